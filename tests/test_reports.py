"""Tests for the per-state Markdown reports."""

from datetime import datetime
from decimal import Decimal

import pytest

from backpay.analysis.report_text import ReportTemplate
from backpay.errors import SettingsError
from backpay.plans.reports import write_state_reports
from backpay.statements import render_sql_query
from tests.support import (
    read_csv_folder,
    connect_duckdb,
    rows,
    violations,
    write_tables,
)


@pytest.fixture
def tables(tmp_path):
    cases = violations(
        {
            "state_name": "New York",
            "amount_assessed": 1234.5,
            "date_opened": datetime(2010, 3, 5),
        },
        {"amount_claimed": 0.0},
        {"state_name": "Colorado", "amount_paid": 5.0},
        {"state_name": "Texas"},
    )
    return write_tables(tmp_path / "in", violations=cases)


def test_report_metrics_match_reference_sql(spark, data_dir):
    query_names = (
        "report_totals",
        "report_availability",
        "report_payments",
        "living_cost_equivalents",
    )
    metrics_by_state = {}
    for query_name in query_names:
        for row in (
            connect_duckdb(data_dir)
            .sql(render_sql_query(query_name))
            .to_arrow_table()
            .to_pylist()
        ):
            metrics_by_state.setdefault(row["state_name"], {}).update(row)
    bins = (
        connect_duckdb(data_dir)
        .sql(render_sql_query("report_histograms"))
        .to_arrow_table()
        .to_pylist()
    )

    reports = write_state_reports(spark, data_dir).collect()
    assert {r.state_name for r in reports} == {
        s for s, m in metrics_by_state.items() if m["has_amounts"]
    }
    for report in reports:
        metrics = metrics_by_state[report.state_name]
        paid_share = metrics["paid_share"]
        assert report[1:9] == (
            metrics["no_wins"],
            metrics["has_paid"],
            paid_share != metrics["paid_in_full_share"],
            metrics["has_duration"],
            f"{metrics['total_cases']:,}",
            metrics["first_date"] and f"{metrics['first_date']:%B %Y}",
            f"${metrics['total_amount']:,.2f}",
            None if paid_share is None else f"{Decimal(str(paid_share)):.0%}",
        )
        expected_snippets = [
            value
            for name, value in metrics.items()
            if name.endswith(("_name", "_text"))
        ]
        expected_snippets += [
            f"${Decimal(str(metrics['median_amount'])):,.2f}",
            *report[5:9],
        ]
        expected_snippets += [
            f"| {b['label']} | {b['total_cases']:,} |"
            for b in bins
            if b["state_name"] == report.state_name
            and (b["measure"] == "amount" or report.has_durations)
        ]
        assert [
            text for text in expected_snippets if text and text not in report.report
        ] == []
        assert ("Waiting times" in report.report) == report.has_durations
        assert ("paid in full" in report.report) == report.has_paid_in_full


def test_writes_one_file_per_state_and_omits_missing_metrics(spark, tables, tmp_path):
    reports = dict(
        rows(write_state_reports(spark, tables, str(tmp_path)), "state_name", "report")
    )
    report_files = {path.name: path.read_text() for path in tmp_path.rglob("*.md")}
    assert report_files == {
        "new_york.md": reports["New York"] + "\n",
        "ohio.md": reports["Ohio"] + "\n",
    }
    assert not any(
        word in text.lower() for word in ("null", "nan") for text in reports.values()
    )
    skipped_states = read_csv_folder(tmp_path / "write_state_reports/skipped_states")
    assert {record["state_name"] for record in skipped_states} == {"Colorado", "Texas"}

    template = ReportTemplate(
        introductions={"New York": "Since {first_year}: {total}.\n"}
    )
    single_state_df = write_state_reports(
        spark, tables, str(tmp_path), ["new_york"], template
    )
    assert rows(single_state_df, "state_name") == [("New York",)]
    updated_files = {path.name: path.read_text() for path in tmp_path.rglob("*.md")}
    assert "Since 2010: $1,234.50." in updated_files["new_york.md"]
    assert updated_files["ohio.md"] == report_files["ohio.md"]


def test_rejects_unknown_state(spark, tables):
    with pytest.raises(SettingsError, match="atlantis"):
        write_state_reports(spark, tables, states=["atlantis"])


def test_rejects_unknown_template_field(spark, tables):
    with pytest.raises(SettingsError, match="governor"):
        write_state_reports(spark, tables, wording=ReportTemplate(title="{governor}"))
