"""Tests for date parsing with explicit formats and for format inference. The agency files are synthetic."""

import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col, isnotnull, lower

from backpay.agencies.by_settings import NEW_AGENCIES
from backpay.errors import DataQualityError, SettingsError
from backpay.functions.dates import parse_date
from backpay.functions.text import BLANK_TOKENS
from backpay.functions.timestamps import parse_timestamp
from backpay.operators.date_formats import KNOWN_FORMATS, infer_formats
from backpay.operators.normalize import SourceSpec
from backpay.plans import deliveries
from backpay.plans.claims import normalize_csv
from backpay.sources.tables import read_table
from tests.sample_files import write_folder
from tests.support import read_csv_folder, make_df, rows

# strptime formats for dates without slashes (keyed by regex), and time suffixes for dates with slashes.
OTHER_FORMATS_BY_PATTERN = {
    r"\d{4}-\d\d-\d\d": ["%Y-%m-%d"],
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d": ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"],
    r"\d{4}[01]\d[0-3]\d": ["%Y%m%d"],
    r"\d\d?-[A-Za-z]{3}-\d{4}": ["%d-%b-%Y"],
    r"[A-Za-z]+ \d\d?, \d{4}": ["%b %d, %Y", "%B %d, %Y"],
}
TIME_FORMATS = ["", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p"]


def reference_parse_date(text: str, day_month_format: str) -> datetime | None:
    slash_formats = [
        f"{day_month_format}/{year}{time}"
        for year in ("%y", "%Y")
        for time in TIME_FORMATS
    ]
    formats_by_pattern = OTHER_FORMATS_BY_PATTERN | {
        r"\d\d?/\d\d?/(\d\d){1,2}( \d\d?(:\d\d){1,2}( [AaPp][Mm])?)?": slash_formats
    }
    for pattern, formats in formats_by_pattern.items():
        for fmt in formats if re.fullmatch(pattern, text.strip(), re.ASCII) else ():
            try:
                date = datetime.strptime(text.strip(), fmt)
            except ValueError:
                continue
            return date if 1678 <= date.year <= 2261 else None
    return None


def reference_infer_formats(export_rows: list[dict]) -> list[tuple]:
    headers = {}
    cells_by_column = defaultdict(list)
    results = []
    for row in sorted(export_rows, key=lambda row: row["row_id"]):
        sheet_key = row["file_id"], row["sheet_no"]
        for column_index, (name, text) in enumerate(
            zip(headers.get(sheet_key, ()), row["cells"])
        ):
            if name is not None and text is not None and text not in BLANK_TOKENS:
                candidates = reference_parse_date(text, "%m/%d"), reference_parse_date(
                    text, "%d/%m"
                )
                cells_by_column[row["state_name"], name].append(
                    ((*sheet_key, row["row_no"], column_index), candidates)
                )
        if sum(cell is not None for cell in row["cells"]) >= 3:
            headers.setdefault(sheet_key, row["cells"])
    for column_key, cells in cells_by_column.items():
        day_first_margin = sum(
            bool(day_first) - bool(month_first) for _, (month_first, day_first) in cells
        )
        order_if_tied = "ambiguous" if any(a != b for _, (a, b) in cells) else "either"
        day_order = (
            "day_first"
            if day_first_margin > 0
            else "month_first" if day_first_margin < 0 else order_if_tied
        )
        if 2 * sum(any(candidates) for _, candidates in cells) > len(cells):
            results += [
                (*position, *column_key, day_order, candidates[day_first_margin > 0])
                for position, candidates in cells
            ]
    return sorted(results)


def run_parse_timestamp(spark, texts: list, formats: list[str]) -> list:
    df = make_df(spark, list(enumerate(texts)), "n int, text string")
    return [
        date for _, date in rows(df.select("n", parse_timestamp(col("text"), formats)))
    ]


def test_parses_explicit_formats(spark):
    expected = {
        "3/9/2021 2:05:00 PM": datetime(2021, 3, 9, 14, 5),
        "\xa03/9/2021 12:05:59 am\n": datetime(2021, 3, 9, 0, 5, 59),
        "3/9/2021 12:05:00 pM": datetime(2021, 3, 9, 12, 5),
        "3/14/2021 2:30:00 AM": datetime(2021, 3, 14, 2, 30),
        "3/9/2021 0:05:00 AM": None,
        "3/9/2021 13:05:00 PM": None,
        "3/9/2021 2:05:60 PM": None,
        "2/29/2021 2:05:00 PM": None,
        "3/9/1677 2:05:00 PM": None,
        "01.02.69": datetime(1969, 1, 2),
        "13.02.68": datetime(2068, 2, 13),
        "01x02x69": None,
        "9 of MARCH 2021 at 23": datetime(2021, 3, 9, 23),
        "9 of March 2021 at 24": None,
        "": None,
        None: None,
    }
    formats = ["M/d/yyyy h:mm:ss a", "MM.dd.yy", "dd.MM.yy", "d 'of' MMMM yyyy 'at' H"]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert run_parse_timestamp(session, list(expected), formats) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "name", ["yyyy-MM", "yyyy-MM-dd Q", "yyyy-MM-dd h:mm", "yyyy-MM-dd H a", "d/d/M/yy"]
)
def test_invalid_format_raises(spark, name):
    with pytest.raises(SettingsError):
        parse_timestamp(col("text"), [name])


def test_known_formats_cover_all_values_parsed_by_parse_date(spark, data_dir):
    month_first_formats = [fmt for fmt in KNOWN_FORMATS if not fmt.startswith("d/")]
    raw_opened = col("raw_opened")
    claims = read_table(spark, data_dir, "claim_rows")
    parseable_df = claims.where(isnotnull(parse_date(raw_opened)))
    assert (
        parseable_df.where(
            parse_timestamp(raw_opened, month_first_formats) == parse_date(raw_opened)
        ).count()
        == parseable_df.count()
        > 0
    )


def test_infers_day_order_formats_and_unparsed_count_per_column(spark):
    columns = {
        "day": [
            "13/1/2020",
            "2/1/2020",
            "14/1/20 9:30",
            "1/13/2020",
            "soon",
            "N/A",
            None,
        ],
        "month": ["1/13/2020", "May 1, 2020", "June 1, 2020", "July 4, 2020"],
        "ambiguous": ["1/2/2020", "3/3/2020"],
        "either": ["2020-01-02", "3/3/2020", "2020-02-30"],
        "half": ["2020-01-02", "Acme"],
        "blank": ["", None],
    }
    values_df = make_df(
        spark,
        [(name, text) for name in columns for text in columns[name]],
        "name string, text string",
    )
    assert rows(infer_formats(values_df, ["name"])) == [
        ("ambiguous", "ambiguous", ["M/d/yyyy"], 2, 0),
        ("day", "day_first", ["d/M/yyyy", "d/M/yy H:mm"], 5, 2),
        ("either", "either", ["yyyy-MM-dd", "M/d/yyyy"], 3, 1),
        ("month", "month_first", ["MMMM d, yyyy", "M/d/yyyy"], 4, 0),
    ]


def test_inference_on_sample_files_matches_reference_implementation(
    spark, data_dir, tmp_path
):
    pdfs = read_table(spark, data_dir, "raw_files").where(
        lower("file_path").endswith(".pdf")
    )
    export_rows = (
        deliveries.stack_export_files(spark, data_dir)
        .join(pdfs, "file_id", "anti")
        .toArrow()
        .to_pylist()
    )
    inferred_df = deliveries.infer_date_formats(spark, data_dir, str(tmp_path))
    assert rows(inferred_df) == reference_infer_formats(export_rows) != []
    (oregon,) = [
        r
        for r in read_csv_folder(tmp_path / "infer_date_formats/date_columns")
        if r["state_name"] == "Oregon"
    ]
    assert oregon["day_order"] == "day_first" and oregon["formats"].startswith(
        "d/M/yyyy"
    )
    assert (
        int(oregon["n_unread"])
        == inferred_df.where("state_name = 'Oregon' AND date_value IS NULL").count()
    )


def test_reports_ambiguous_column_below_banner_row(spark, tmp_path):
    files_dir = write_folder(
        tmp_path / "raw",
        {"idaho/a.csv": b"Report,1/1/2020\nFirm,On,Sum\nSpud Co,1/2/2020,5\n"},
    )
    inferred_df = deliveries.infer_date_formats(
        spark, "unused", str(tmp_path), files_dir=files_dir
    )
    assert rows(inferred_df.drop("file_id")) == [
        (0, 2, 1, "Idaho", "On", "ambiguous", datetime(2020, 1, 2))
    ]
    with pytest.raises(DataQualityError, match="ambiguous_dates"):
        deliveries.infer_date_formats(spark, "unused", strict=True, files_dir=files_dir)


def test_infers_oregon_dates_without_custom_cleaner(spark, data_dir):
    oregon_spec = NEW_AGENCIES["Oregon"]
    spec_without_date_cleaner = SourceSpec(
        oregon_spec.columns,
        cleaners={"amount_claimed": oregon_spec.cleaners["amount_claimed"]},
    )

    def collect_dates(spec: SourceSpec, **settings) -> set:
        normalized_df = deliveries.normalize_new_agencies(
            spark, data_dir, sources={"Oregon": spec}, **settings
        )
        return set(
            rows(
                normalized_df.dropna(subset="date_opened"),
                "violation_uuid",
                "date_opened",
            )
        )

    assert (
        collect_dates(spec_without_date_cleaner, infer_dates=True)
        >= collect_dates(oregon_spec)
        != set()
    )


def test_infers_dates_for_agency_without_dedicated_transform(spark, tmp_path):
    csv_dir = write_folder(
        tmp_path, {"a.csv": b"Filed\n3/9/2021 2:05:00 PM\n23/9/2021 9:00:00 AM\n"}
    )
    normalized_df = normalize_csv(
        spark, csv_dir, "Idaho", SourceSpec({"date_opened": "Filed"}), infer_dates=True
    )
    assert rows(normalized_df, "date_opened") == [
        (datetime(2021, 9, 3, 14, 5),),
        (datetime(2021, 9, 23, 9),),
    ]
