"""Tests for the shared normalizer and its settings."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lower

from backpay.errors import DataQualityError, SettingsError
from backpay.functions.numbers import parse_cents
from backpay.operators.labels import ValueMaps
from backpay.operators.normalize import Normalizer, NormalizerSettings, SourceSpec
from backpay.plans.claims import normalize_claims, normalize_csv
from backpay.schema import CANONICAL_COLUMNS
from backpay.sources.tables import SCHEMAS
from tests.support import make_arrow_table, read_csv_folder, make_df, rows, write_tables


def make_status_map(*entries: tuple[str, str | None]) -> list[dict]:
    common_fields = {"state_name": "Ohio", "column_name": "case_status"}
    return [
        {**common_fields, "raw_label": raw, "canonical": canonical}
        for raw, canonical in entries
    ]


@pytest.fixture
def tables(tmp_path):
    claims = [
        {"state_name": "Ohio", "raw_status": status}
        for status in ("A", "B", "C", "A ", None)
    ]
    status_map = make_status_map(
        ("A", "open"), ("A", "closed"), ("closed", "paid"), ("B", ""), ("C", "drop")
    )
    return write_tables(tmp_path / "in", claim_rows=claims, value_maps=status_map)


def test_writes_valid_rows_and_reports_rejected_rows(spark, tables, tmp_path):
    result_df = normalize_claims(spark, tables, str(tmp_path))
    assert rows(result_df, "row_id", "case_status") == [
        (1, "closed"),
        (2, None),
        (5, None),
    ]
    written = read_csv_folder(tmp_path / "normalize_claims/states/state=ohio")
    assert [tuple(record) for record in written] == [CANONICAL_COLUMNS] * 3
    (rejected_row,) = read_csv_folder(
        tmp_path / "normalize_claims/problems/rejected_rows"
    )
    assert (rejected_row["row_id"], rejected_row["case_status"]) == ("4", "A ")


def test_value_maps_apply_to_any_column_before_custom_cleaners(spark):
    columns = {
        "employer_name": "Firm",
        "amount_claimed": "Amt. Due",
        "amount_paid": "paid",
        "case_status": "status",
    }
    ohio_spec = SourceSpec(
        columns, cleaners={"amount_claimed": parse_cents, "case_status": lower}
    )
    entries = [
        (1, "Ohio", "employer_name", "Old Co", "drop"),
        (2, "Ohio", "amount_claimed", "cap", "250"),
        (3, "Ohio", "amount_paid", "99.0", None),
        (4, "Ohio", "case_status", "C", "CLOSED"),
    ]
    value_maps = ValueMaps(make_df(spark, entries, SCHEMAS["value_maps"]))
    raw_df = make_df(
        spark,
        [
            (1, "Ohio", "Old Co", "cap", 99.0, "C"),
            (2, "Ohio", "B", "5", 2e10, None),
            (3, "Iowa", "Old Co", "5"),
        ],
        "row_id bigint, state_name string, Firm string, `Amt. Due` string, paid double, status string",
    )
    result_df = Normalizer(
        NormalizerSettings({"Ohio": ohio_spec}, SourceSpec(columns)), value_maps
    ).normalize(raw_df)
    assert rows(result_df, "row_id", *columns) == [
        (1, "drop", 2.5, None, "closed"),
        (2, "B", 0.05, 2e10, None),
        (3, "Old Co", 5, None, None),
    ]
    with pytest.raises(SettingsError, match="cleaners for unmapped columns: date_paid"):
        SourceSpec(columns, cleaners={"date_paid": lower})


def test_strict_mode_does_not_publish_on_failed_check(spark, tables, tmp_path):
    with pytest.raises(DataQualityError, match="domain: case_status"):
        normalize_claims(spark, tables, str(tmp_path), strict=True)
    assert not (tmp_path / "normalize_claims/states").exists()


def test_value_map_for_unmapped_column_raises(spark, tables):
    settings = NormalizerSettings({"Ohio": SourceSpec({"employer_name": "employer"})})
    with pytest.raises(
        SettingsError, match="Ohio has a value map for unmapped case_status"
    ):
        normalize_claims(spark, tables, settings=settings)


@pytest.mark.parametrize(
    "columns, options, complaint",
    [
        ({"wages": "W"}, {}, "not canonical"),
        ({"violation_category": "C"}, {"split_categories": True}, "delimiter"),
        ({}, {"split_categories": True, "delimiter": ";"}, "category column"),
        ({"amount_paid": "P"}, {"paid_flag": "F"}, "assessed or a claimed"),
    ],
)
def test_invalid_source_spec_raises(columns, options, complaint):
    with pytest.raises(SettingsError, match=complaint):
        SourceSpec(columns, **options)


def test_missing_input_column_raises(spark):
    normalizer = Normalizer(
        NormalizerSettings(default=SourceSpec({"employer_name": "Firm"}))
    )
    with pytest.raises(SettingsError, match="missing columns: Firm"):
        normalizer.normalize(make_df(spark, [], "row_id bigint, state_name string"))


def test_applies_per_source_column_mapping_and_options(spark):
    raw_df = make_df(
        spark,
        [
            (1, "Iowa", "tips | breaks", "$40", 7.0, "yes", "1/1/2015"),
            (2, "Utah", "tips", "$40", 7.0, "yes", "1/2/2015"),
        ],
        "row_id bigint, state_name string, Kind string, `Amt. Due` string, n double, Paid string, On string",
    )
    shared_columns = {"violation_category": "Kind", "date_opened": "On"}
    sources = {
        "Iowa": SourceSpec(
            shared_columns | {"amount_claimed": "Amt. Due"}, True, "|", paid_flag="Paid"
        ),
        "Utah": SourceSpec(shared_columns | {"amount_claimed": "n"}),
    }
    result_df = Normalizer(
        NormalizerSettings(sources, cutoff=datetime(2015, 1, 1))
    ).normalize(raw_df)
    assert rows(
        result_df,
        "violation_uuid",
        "violation_category",
        "amount_claimed",
        "amount_paid",
    ) == [
        ("Iowa/record/1#0", "tips", 40, 40),
        ("Iowa/record/1#1", "breaks", 40, 40),
        ("Utah/record/2#0", "tips", 7, None),
    ]
    assert set(rows(result_df, "row_id", "date_opened")) == {
        (1, datetime(2015, 1, 1)),
        (2, None),
    }


def test_normalize_csv_reads_agency_without_recipe(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [f"Firm {n},{'AB'[n % 2]},${n}" for n in range(3000)]
    (tmp_path / "in/1.csv").write_text(
        "\n".join(["Firm,Stage,Amt. Due", *lines[:2990]])
    )
    (tmp_path / "in/2.csv").write_text(
        "\r\n".join(["Firm,Stage,Amt. Due", *lines[2990:]])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    spec = SourceSpec(
        {"employer_name": "Firm", "case_status": "Stage", "amount_claimed": "Amt. Due"}
    )
    maps_df = session.createDataFrame(
        make_arrow_table("value_maps", make_status_map(("A", "open"), ("B", "drop")))
    )
    result_df = normalize_csv(session, str(tmp_path / "in"), "Ohio", spec, maps_df)
    assert rows(
        result_df, "row_id", "employer_name", "case_status", "amount_claimed"
    ) == [(n, f"Firm {n}", "open", n) for n in range(0, 3000, 2)]
