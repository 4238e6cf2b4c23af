"""Example-based tests for the agency exports that need the most cleaning. Employer names are fictional."""

from datetime import datetime

from backpay.plans import exports, transforms
from tests.support import rows, make_sheet_rows, write_tables


def test_california_forward_fills_and_sums_line_items_per_case(spark, tmp_path):
    report = [
        ["Claims by docket date"],
        [None, "DIR Case Name ↑", None, "Account Name", "EE(s) Amt Assessed"],
        [None, "A", None, "Grove Co", "0.10"],
        [None, None, None, None, "0.20"],
        [None, "Subtotal", None, None, "0.30"],
        [None, None, "Count", None, "2"],
        [None, "B", None, "Shore Co", "N/A"],
        ["", None],
        [None, "A"],
    ]
    input_dir = write_tables(
        tmp_path, export_rows=make_sheet_rows("California", report)
    )
    flattened_df = exports.flatten_claim_reports(spark, input_dir)
    assert rows(
        flattened_df,
        "row_id",
        "dir_case_name",
        "account_name",
        "n_lines",
        "ee_s_amt_assessed",
    ) == [
        (3, "A", "Grove Co", 3, 0.5),
        (7, "B", "Shore Co", 1, None),
    ]


def test_wisconsin_forward_fills_within_sheet_excluding_header(spark, tmp_path):
    header = ["Respondent", "Case Status", "Payment Received"]
    export_rows = make_sheet_rows(
        "Wisconsin", [header, [], ["Dairy Co", "closed", "5"], ["NA"]]
    )
    export_rows += make_sheet_rows("Wisconsin", [header, []], sheet_no=1)
    result = transforms.transform_wisconsin(
        spark, write_tables(tmp_path, export_rows=export_rows)
    )
    assert rows(result, "row_id", "employer_name", "case_status", "amount_paid") == [
        (2, None, None, None),
        (3, "Dairy Co", None, 5),
        (4, "Dairy Co", "closed", None),
        (6, None, None, None),
    ]


def test_south_carolina_joins_on_normalized_case_number_within_file(spark, tmp_path):
    def make_amount_rows(file_id, *data_rows):
        return make_sheet_rows(
            "South Carolina",
            [["Case", "Amt. Paid"], *data_rows],
            file_id,
            1,
            sheet_name="Sheet2",
        )

    cases = [
        ["Case", "Respondent"],
        ["WP-1", "Palm Co"],
        ["WP-2", "Reed Co"],
        [" ", "Blank Co"],
    ]
    export_rows = make_sheet_rows("South Carolina", cases, sheet_name="Sheet1")
    export_rows += make_amount_rows(
        1, ["wp-1\xa0", "9"], [" ", "7"], [" Wp-1", "8"]
    ) + make_amount_rows(2, ["WP-2", "6"])
    result = transforms.transform_south_carolina(
        spark, write_tables(tmp_path, export_rows=export_rows)
    )
    assert rows(result, "employer_name", "match_no", "amount_paid") == [
        ("Blank Co", 0, None),
        ("Palm Co", 0, 9),
        ("Palm Co", 1, 8),
        ("Reed Co", 0, None),
    ]
    assert result.select("case_uuid").distinct().count() == 4


def test_utah_takes_first_date_and_concatenates_distinct_employers(spark, tmp_path):
    rows_by_file_kind = {
        "amounts": [
            ["Case", "Amount Sought"],
            ["U1", "$5"],
            ["U2", "$6"],
            ["", "$7"],
            ["", "Total"],
        ],
        "dates": [["U1", "1/2/20"], ["U2", ""], ["U2", "3/4/20"], ["", "5/6/20"]],
        "employers": [
            ["U1", "Zion Co"],
            ["U1", "Arch Co"],
            ["U1", "Zion Co"],
            ["U2", "N/A"],
        ],
    }
    export_rows = []
    for file_id, (file_kind, cell_rows) in enumerate(rows_by_file_kind.items()):
        export_rows += make_sheet_rows("Utah", cell_rows, file_id, file_kind=file_kind)
    result = transforms.transform_utah(
        spark, write_tables(tmp_path, export_rows=export_rows)
    )
    assert rows(result, "amount_claimed", "date_opened", "employer_name") == [
        (5, datetime(2020, 1, 2), "Zion Co,Arch Co"),
        (6, None, None),
        (7, None, None),
    ]


def test_new_jersey_amount_paid_is_final_minus_outstanding_wages(spark, tmp_path):
    data_rows = [["100.10", balance] for balance in ("30.20", "0", None, "150")]
    export_rows = make_sheet_rows(
        "New Jersey", [["Final Wages", "Outstanding Wages"], *data_rows]
    )
    result = transforms.transform_new_jersey(
        spark, write_tables(tmp_path, export_rows=export_rows)
    )
    assert rows(result, "row_id", "amount_paid") == [
        (2, 69.9),
        (3, 100.1),
        (4, 100.1),
        (5, None),
    ]


def test_texas_filters_before_deduplicating(spark, tmp_path):
    data_rows = [
        (1, "NO", 310),
        (1, "NO", 950),
        (1, "YES", 310),
        (2, "YES", 975),
        (3, "yes", None),
    ]
    data_rows += [(None, "YES!", None), (None, "YES", None)]
    claims = [
        dict(zip(("wage_claim_id", "awarded", "fk_vcmplnt_stscd"), row))
        for row in data_rows
    ]
    result = transforms.transform_texas(
        spark, write_tables(tmp_path, coded_claims=claims)
    )
    assert rows(result, "row_id") == [(2,), (6,)]


def test_indiana_uses_claimed_amount_as_assessed_when_wages_are_owed(spark, tmp_path):
    old_layout = [
        ["Wages Owed?", "Amount Claimed", "Employer", "Employer Name"],
        ["Yes", "$5", "Old Co", "x"],
    ]
    new_layout = [
        ["Employer Name", "Amount of Claim", "Determination (Are Wages Owed)"],
        ["A", "6", " y"],
        ["B", "7"],
    ]
    input_dir = write_tables(
        tmp_path,
        export_rows=make_sheet_rows("Indiana", old_layout)
        + make_sheet_rows("Indiana", new_layout, file_id=2),
    )
    result = transforms.transform_indiana(spark, input_dir)
    assert rows(result, "amount_claimed", "amount_assessed", "employer_name") == [
        (5, 5, "Old Co"),
        (6, 6, "A"),
        (7, None, "B"),
    ]


def test_iowa_and_montana_set_status_to_null_when_raw_payment_is_present(
    spark, tmp_path
):
    iowa = [
        ["Case Status", "Amount Received"],
        ["open", "0"],
        ["stale", "soon"],
        ["open", "N/A"],
    ]
    montana = [["PAYMENTS RCVD", "ICCU_CASE_STS_TYP_DESC"], ["$3", "open"]]
    input_dir = write_tables(
        tmp_path,
        export_rows=make_sheet_rows("Iowa", iowa)
        + make_sheet_rows("Montana", montana, file_id=2),
    )
    assert rows(
        transforms.transform_iowa_montana(spark, input_dir),
        "row_id",
        "case_status",
        "amount_paid",
    ) == [
        (2, None, 0),
        (3, None, None),
        (4, "open", None),
        (6, None, 3),
    ]


def test_kansas_applies_first_twelve_headers_of_first_sheet_to_all_sheets(
    spark, tmp_path
):
    export_rows = make_sheet_rows(
        "Kansas",
        [
            ["Employer", "Notes", *[""] * 10, "Wages"],
            ["Wheat Co", "paid", *[""] * 10, "9"],
        ],
    )
    export_rows += make_sheet_rows(
        "Kansas", [["Firm", "Notes"], ["Plain Co"]], sheet_no=1
    )
    export_rows += make_sheet_rows("Kansas", [["Headless Co", "closed"]], sheet_no=2)
    result = transforms.transform_kansas(
        spark, write_tables(tmp_path, export_rows=export_rows)
    )
    assert rows(result, "row_id", "employer_name", "case_status", "amount_claimed") == [
        (2, "Wheat Co", "paid", None),
        (4, "Plain Co", None, None),
        (5, "Headless Co", "closed", None),
    ]


def test_massachusetts_drops_vacated_citations_and_explodes_categories(spark, tmp_path):
    header = [
        "Employer",
        "Paid In Full",
        "City, State",
        "Appeal Filed",
        "With Specific Intent",
    ]
    citations = [
        [*header, "Violation Description", "Total Assessed"],
        ["Cod Co", "Yes", " Salem, MA", "oh YES", "N/A", "tips, overtime", "$40"],
        ["Elm Co", "vacated", "Salem,MA ", "no", "NA", "", "$50"],
        ["Gone Co", "Vacated"],
        ["null", "Yes"],
    ]
    input_dir = write_tables(
        tmp_path, export_rows=make_sheet_rows("Massachusetts", citations)
    )
    cleaned_df = exports.preclean_citations(spark, input_dir)
    assert rows(cleaned_df, "row_id", "city", "appeal_filed", "specific_intent") == [
        (2, "Salem", "Yes", None),
        (3, "Salem,MA", "no", "No"),
    ]
    result = transforms.transform_massachusetts(spark, input_dir)
    assert rows(
        result,
        "row_id",
        "piece",
        "violation_category",
        "amount_assessed",
        "amount_paid",
    ) == [
        (2, 0, "tips", 40, 40),
        (2, 1, "overtime", 40, 40),
        (3, 0, None, 50, 0),
    ]


def test_nebraska_derives_status_from_flags_in_priority_order(spark, tmp_path):
    citations = [
        ["Affirmed", "Appeal", "Hearing Date", "Withdrawn", "Paid", "Citation Amount"],
        ["Y", "Y", "1/1/20", "Y", "TRUE", "500"],
        ["N", "Y", "to be set", "Y", "No", "500"],
        ["", "Y", "N/A", "Y", "Y"],
        ["maybe", "", "1/1/20", "1"],
        [],
    ]
    result = transforms.transform_nebraska(
        spark,
        write_tables(tmp_path, export_rows=make_sheet_rows("Nebraska", citations)),
    )
    assert rows(result, "row_id", "case_status", "amount_paid") == [
        (2, "affirmed", 500),
        (3, "overturned", 0),
        (4, "pending appeal", None),
        (5, "withdrawn", 0),
        (6, "closed", 0),
    ]


def test_new_york_preserves_category_positions_after_filtering(spark, tmp_path):
    export_rows = make_sheet_rows(
        "New York", [["Claim Types", "Deposits"], ["Misc, OT,,tips", "8"]]
    )
    common_fields = {"state_name": "New York", "column_name": "violation_category"}
    value_maps = [
        common_fields | {"raw_label": "Misc", "canonical": "drop"},
        common_fields | {"raw_label": "OT", "canonical": "overtime"},
    ]
    result = transforms.transform_new_york(
        spark, write_tables(tmp_path, export_rows=export_rows, value_maps=value_maps)
    )
    assert rows(result, "piece", "violation_category", "amount_paid") == [
        (1, "overtime", 8),
        (3, "tips", 8),
    ]


def test_header_is_read_only_from_expected_row_below_banner(spark, tmp_path):
    cell_rows = [["ACCOUNT NAME"]] * 7 + [
        ["CLAIM AMOUNT", "ACCOUNT NAME"],
        ["3", "Bay Co"],
        [],
    ]
    input_dir = write_tables(
        tmp_path, export_rows=make_sheet_rows("Rhode Island", cell_rows)
    )
    result = transforms.transform_banner_sheets(spark, input_dir)
    assert rows(result, "row_id", "employer_name", "amount_claimed") == [
        (9, "Bay Co", 3),
        (10, None, None),
    ]


def test_west_virginia_drops_only_fully_blank_rows(spark, tmp_path):
    export_rows = make_sheet_rows(
        "West Virginia", [["Company/ Person"], [], ["", "N/A"], [" "], [None, "x"]]
    )
    result = transforms.transform_west_virginia(
        spark, write_tables(tmp_path, export_rows=export_rows)
    )
    assert rows(result, "row_id", "employer_name") == [(4, " "), (5, None)]
