"""Tests for merging, refreshing, exporting and enriching the national table."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from backpay.errors import DataQualityError, SettingsError
from backpay.operators.validate import apply_types, failed_checks, write_and_validate
from backpay.plans import enrichment, national, national_table
from backpay.plans.claims import normalize_claims
from backpay.schema import CANONICAL_COLUMNS, OWED_COLUMN, REASON_COLUMN, WON_COLUMN
from backpay.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    read_csv_folder,
    get_file_mtimes,
    rows,
    spark_jobs,
    violations,
    write_tables,
)

OLD = datetime(2022, 12, 1)
NEW = datetime(2022, 12, 2)


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    # Synthetic names designed to break CSV parsers.
    names = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "end\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        " pad\t",
        " ",
        "#hash",
        "\ufeffmark",
        "金龍 é",
        "x" * 100_000,
        '"a"\n"b",',
        "nul\0l",
    ]
    timestamps = [
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(1500, 1, 1),
        datetime(2020, 1, 1, 0, 0, 0, 500),
    ]
    records = violations(
        *({"employer_name": name} for name in names),
        *(
            {"date_paid": timestamp, "state_name": "New York"}
            for timestamp in timestamps
        ),
        *(
            {"amount_paid": x, "state_name": "a/b"}
            for x in (0.1 + 0.2, 1e300, 5e-324, float("inf"))
        ),
    )
    input_dir = write_tables(tmp_path / "in", violations=records)
    national_table.export_violations_csv(spark, input_dir, str(tmp_path))
    rerun_df = national_table.export_violations_csv(spark, input_dir, str(tmp_path))
    assert rows(rerun_df) == [
        tuple(row.values())
        for row in make_arrow_table("violations", records).to_pylist()
    ]
    files = (tmp_path / "export_violations_csv/states").glob("*/*.csv.gz")
    assert {path.parent.name for path in files} == {
        "state=ohio",
        "state=new_york",
        "state=other",
    }


def test_merge_reads_normalizer_output_files(spark, small_data_dir, tmp_path):
    normalized_df = normalize_claims(spark, small_data_dir, str(tmp_path))
    states_dir = str(tmp_path / "normalize_claims/states")
    merged_df = national_table.merge_state_outputs(
        spark, "unused", str(tmp_path), True, states_dir
    )
    assert rows(merged_df, *CANONICAL_COLUMNS) == rows(
        normalized_df, *CANONICAL_COLUMNS
    )
    published = read_csv_folder(tmp_path / "merge_state_outputs/national")
    assert [tuple(record) for record in published] == [
        CANONICAL_COLUMNS
    ] * merged_df.count()
    assert rows(merged_df, "row_id") == [(n,) for n in range(len(published))]


def test_state_file_with_missing_column_raises(spark, tmp_path):
    (tmp_path / "iowa.csv").write_text(",".join(CANONICAL_COLUMNS) + "\nc1,v1,Iowa\n")
    (tmp_path / "ohio.csv").write_text(
        ",".join(CANONICAL_COLUMNS[:-1]) + "\nc2,v2,Ohio\n"
    )
    with pytest.raises(Exception, match="ohio.csv"):
        national_table.merge_state_outputs(spark, "unused", files_dir=str(tmp_path))


def test_table_with_missing_column_raises(spark, tmp_path):
    table = make_arrow_table("state_outputs", []).drop_columns("case_status")
    pq.write_table(table, tmp_path / "state_outputs.parquet")
    with pytest.raises(SettingsError, match="case_status"):
        national_table.validation_report(spark, str(tmp_path))


def test_strict_mode_raises_on_duplicate_id(spark, tmp_path):
    records = violations({"violation_uuid": "twice"}, {"violation_uuid": "twice"})
    input_dir = write_tables(tmp_path / "in", state_outputs=records)
    for job in (national_table.merge_state_outputs, national_table.validation_report):
        with pytest.raises(DataQualityError, match="unique"):
            job(spark, input_dir, str(tmp_path), strict=True)
    assert not (tmp_path / "merge_state_outputs/national").exists()


def test_refresh_rewrites_only_changed_states_and_is_idempotent(spark, tmp_path):
    incoming = violations(
        {"written_at": OLD},
        {"written_at": NEW, "case_status": "unheard of"},
        {"state_name": "Iowa", "written_at": OLD},
        {"state_name": "Iowa", "written_at": NEW},
        {"state_name": "Utah", "written_at": NEW},
    )
    existing = violations({}, {"state_name": "Iowa"}, {"state_name": "iowa"})
    input_dir = write_tables(
        tmp_path / "in", violations=existing, state_outputs=incoming
    )

    def refresh(**kwargs):
        refreshed_df = national_table.refresh_changed_states(
            spark, input_dir, str(tmp_path), **kwargs
        )
        return rows(refreshed_df, "state_name", "origin", "row_id")

    assert {origin for _, origin, _ in refresh(last_build=NEW)} == {"stored"}
    ohio_partition = tmp_path / "refresh_changed_states/national/state=ohio"
    mtimes_before = get_file_mtimes(ohio_partition)
    assert (
        refresh()
        == refresh()
        == [
            ("Iowa", "incoming", 3),
            ("Iowa", "incoming", 4),
            ("Ohio", "stored", 1),
            ("Utah", "incoming", 5),
            ("iowa", "stored", 3),
        ]
    )
    assert mtimes_before and get_file_mtimes(ohio_partition) == mtimes_before


def test_enrichment_applies_each_outcome_rule(spark, tmp_path):
    cases_by_outcome = {
        (None, "unknown_status"): {"case_status": "lost", "state_name": "Texas"},
        (True, "source_all_decided"): {
            "case_status": "dismissed",
            "state_name": "Texas",
        },
        (False, "incomplete_status"): {"case_status": "dismissed", "amount_paid": 50.0},
        (True, "final_status"): {"case_status": "affirmed"},
        (True, "payment_recorded"): {"case_status": "closed", "amount_paid": 0.0},
        (False, "no_amounts"): {"amount_paid": float("nan"), "state_name": "Oregon"},
        (True, "assessed_positive"): {"amount_assessed": 0.01},
        (False, "assessed_not_positive"): {"amount_assessed": 0.0},
        (False, "assessment_missing"): {"amount_claimed": 5.0},
        (None, "undeterminable"): {"amount_claimed": 5.0, "state_name": "Oregon"},
    }
    input_dir = write_tables(
        tmp_path / "in", violations=violations(*cases_by_outcome.values())
    )
    enriched_df = enrichment.enrich_violations(spark, input_dir, str(tmp_path))
    assert [
        row[1:] for row in rows(enriched_df, "row_id", WON_COLUMN, REASON_COLUMN)
    ] == list(cases_by_outcome)
    unknown_statuses = read_csv_folder(
        tmp_path / "enrich_violations/problems/unknown_statuses"
    )
    assert unknown_statuses == [
        {"state_name": "Texas", "case_status": "lost", "count": "1"}
    ]
    with pytest.raises(DataQualityError, match="lost"):
        enrichment.enrich_violations(spark, input_dir, strict=True)


def test_ledger_amount_columns_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", amount_ledger=[{"claimed": 1.0, "award_am": 2.0}]
    )
    enrichment.enrich_ledger(
        spark, input_dir, str(tmp_path), amounts=("award_am", "claimed", "paid")
    )
    assert [
        record[OWED_COLUMN] for record in read_csv_folder(tmp_path / "enrich_ledger")
    ] == ["1.0"]


def test_felony_table_is_sorted_and_reports_states_without_threshold(spark, tmp_path):
    cases = violations(
        {"state_name": "zone"},
        {"amount_claimed": 500.0},
        {"amount_claimed": 499.99},
        {},
    )
    thresholds = [
        {"state_name": "Ohio", "felony_theft_threshold": text} for text in (" 500", "1")
    ]
    input_dir = write_tables(
        tmp_path / "in", violations=cases, felony_thresholds=thresholds
    )
    national.felony_by_state(spark, input_dir, str(tmp_path))
    felony_rows = read_csv_folder(tmp_path / "felony_by_state/felony_by_state")
    assert [(r["state_name"], r["n_below"], r["n_reaching"]) for r in felony_rows] == [
        ("Ohio", "2", "1"),
        ("zone", "1", "0"),
        ("total", "3", "1"),
    ]
    with pytest.raises(DataQualityError, match="zone"):
        national.felony_share(spark, input_dir, strict=True)


def test_write_and_validate_counts_failed_checks_in_single_job(
    spark, data_dir, tmp_path
):
    typed_df = apply_types(read_table(spark, data_dir, "state_outputs"))
    with spark_jobs(spark) as jobs:
        _, counts = write_and_validate(
            typed_df,
            lambda observed_df: observed_df.write.parquet(str(tmp_path / "typed")),
        )
    report_df = national_table.validation_report(spark, data_dir).where(
        "check_name != 'unique'"
    )
    expected = rows(report_df.groupBy("check_name", "column_name").sum("n_rows"))
    assert (
        len(jobs) == 1
        and rows(failed_checks(counts).drop("n_checked")) == expected != []
    )


def test_strict_mode_does_not_publish_on_failed_check(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        state_outputs=violations({}, {"date_paid": "soon", "state_name": "ohio"}),
    )
    for job in (national_table.stage_state_outputs, national_table.merge_state_outputs):
        with pytest.raises(DataQualityError, match="date_paid"):
            job(spark, input_dir, str(tmp_path), strict=True)
        failures = [
            tuple(r.values())
            for r in read_csv_folder(tmp_path / job.__name__ / "problems/failed_checks")
        ]
        assert failures == [
            ("type", "date_paid", "1", "2"),
            ("domain", "state_name", "1", "2"),
        ]
    assert not (tmp_path / "merge_state_outputs/national").exists()
