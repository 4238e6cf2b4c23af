"""State report templates, compiled to column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    transform,
    when,
    year,
)

from backpay.analysis.characteristics import LIVING_COST_COLUMNS
from backpay.analysis.distributions import DURATION_BINS, STATE_AMOUNT_BINS
from backpay.errors import SettingsError
from backpay.functions.conditions import first_match, is_true
from backpay.functions.formatting import dollars, grouped, month_and_year, percent
from backpay.operators.summaries import Bins

_LEDGER_INTRODUCTION = (
    "This report covers {cases} wage claims in {state}. The state keeps amounts in a ledger that "
    "cannot be tied to these claims, so every money figure describes the awards in that ledger.\n"
)


@dataclass(frozen=True)
class ReportTemplate:
    """Markdown templates for the report sections, with ``{field}`` placeholders.

    A line is omitted if any of its placeholder values is null. ``introductions`` holds per-state
    overrides of the default introduction.
    """

    title: str = "# Unpaid wages in {state}\n"
    introduction: str = "This report covers {cases} wage claims in {state}.\n"
    introductions: Mapping[str, str] = field(
        default_factory=lambda: {"Texas": _LEDGER_INTRODUCTION}
    )
    sources: str = (
        "- Records kept by: {agency}\n"
        "- Released under: {statute}\n"
        "- Earliest record: {since}\n"
    )
    disclaimer: str = (
        "> No record from this state shows that a worker won, so the figures describe all claims, "
        "however they ended.\n"
    )
    amounts: str = (
        "## Money owed\n\n"
        "Workers were owed {total} in all.\n"
        "The median case came to {median}.\n\n"
        "- In weeks of household income, that is about {income_weeks}\n"
        "- In months of rent for three bedrooms, about {rent_months}\n"
        "- In months of mortgage payments, about {mortgage_months}\n"
        "- In weeks of groceries for a family, about {grocery_weeks}\n\n"
        "| Money owed | Cases | Share |\n| --- | ---: | ---: |\n{amount_bins}\n"
    )
    payments: str = (
        "## Money recovered\n\n"
        "The records show a payment in {paid_share} of the cases, adding up to {total_paid}.\n"
    )
    paid_in_full: str = "Only {paid_in_full_share} of the cases were paid in full.\n"
    durations: str = (
        "## Waiting times\n\n"
        "The median case took {median_days} days.\n\n"
        "| Time taken | Cases | Share |\n| --- | ---: | ---: |\n{duration_bins}\n"
    )


def _render_table_rows(bins: Bins, counts_col: str) -> Column:
    def render_row(row: Column) -> Column:
        share = coalesce(percent(row.share, 1), lit("-"))
        return format_string(
            "| %s | %s | %s |", row.label, grouped(row.total_cases), share
        )

    return array_join(transform(bins.histogram(col(counts_col)), render_row), "\n")


def _placeholder_values() -> dict[str, Column]:
    """Map each supported placeholder to the expression for its formatted value."""
    return {
        "state": col("state_name"),
        "agency": col("agency_name"),
        "statute": col("statute_name"),
        "cases": grouped(col("report_cases")),
        "since": month_and_year(col("first_date")),
        "first_year": year("first_date").cast("string"),
        "total": dollars(col("total_amount")),
        "median": dollars(col("median_amount")),
        **{name: col(f"{name}_text") for name in LIVING_COST_COLUMNS},
        "amount_bins": _render_table_rows(STATE_AMOUNT_BINS, "amount_counts"),
        "paid_share": percent(col("paid_share")),
        "paid_in_full_share": percent(col("paid_in_full_share")),
        "total_paid": dollars(col("total_paid")),
        "median_paid": dollars(col("median_paid")),
        "median_days": grouped(col("median_days")),
        "duration_bins": _render_table_rows(DURATION_BINS, "duration_counts"),
    }


def _render_section(template: str, placeholders: Mapping[str, Column]) -> Column:
    def render_line(line: str) -> Column:
        parts = []
        for literal, name, _, _ in Formatter().parse(line):
            parts.append(lit(literal))
            if name is not None:
                if name not in placeholders:
                    raise SettingsError(
                        f"unknown report field {{{name}}}; use {', '.join(placeholders)}"
                    )
                parts.append(f"{name}_text")
        return concat(*parts)

    return concat_ws("", *map(render_line, template.splitlines(keepends=True)))


def render_reports(state_metrics: DataFrame, template: ReportTemplate) -> DataFrame:
    """Render a Markdown report, with section flags, for each row of state metrics and living costs."""
    placeholders = _placeholder_values()
    section_flags = {
        "has_disclaimer": col("no_wins"),
        "has_payments": col("has_paid"),
        "has_paid_in_full": is_true(col("paid_share") != col("paid_in_full_share")),
        "has_durations": col("has_duration"),
    }

    def build_section(text: str, flag_col: str | None = None) -> Column:
        return (
            when(col(flag_col), _render_section(text, placeholders))
            if flag_col
            else _render_section(text, placeholders)
        )

    intro_overrides = [
        (placeholders["state"] == state, build_section(text))
        for state, text in template.introductions.items()
    ]
    report = concat_ws(
        "\n",
        build_section(template.title),
        first_match(intro_overrides, build_section(template.introduction)),
        build_section(template.sources),
        build_section(template.disclaimer, "has_disclaimer"),
        build_section(template.amounts),
        build_section(template.payments, "has_payments"),
        build_section(template.paid_in_full, "has_paid_in_full"),
        build_section(template.durations, "has_durations"),
    )
    formatted = state_metrics.withColumns(
        section_flags | {f"{name}_text": value for name, value in placeholders.items()}
    )
    summary_cols = ("cases_text", "since_text", "total_text", "paid_share_text")
    return formatted.select(
        "state_name", *section_flags, *summary_cols, report.alias("report")
    )
