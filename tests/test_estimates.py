"""Tests for the error bounds of approximate aggregates and for model quality on held-out data."""

import math
from collections import defaultdict

import pytest

from backpay.plans import leads, national
from backpay.statements import render_sql_query
from tests.support import (
    read_csv_folder,
    connect_duckdb,
    read_tables,
    rows,
    violations,
    write_tables,
)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    amounts_by_group = defaultdict(list)
    for _, state, *_, amount in (
        connect_duckdb(input_dir).execute(render_sql_query("amount_cohort")).fetchall()
    ):
        for group in (state, "total") if amount is not None else ():
            amounts_by_group[group].append(amount)
    estimates = rows(national.approx_amount_quartiles(spark, input_dir))
    assert [row[:2] for row in estimates] == sorted(
        (s, len(v)) for s, v in amounts_by_group.items()
    )
    for state, n, *quartiles in estimates:
        sorted_amounts = sorted(amounts_by_group[state])
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((p - 0.001) * n), 1)
            max_rank = min(math.ceil((p + 0.001) * n + 1), n)
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    exact_counts = sorted(
        connect_duckdb(input_dir)
        .sql(render_sql_query("exact_distinct_counts"))
        .fetchall()
    )
    expected = [
        (*row[:2], *(pytest.approx(n, rel=0.05, abs=3) for n in row[2:]))
        for row in exact_counts
    ]
    assert rows(national.approx_distinct_counts(spark, input_dir)) == expected


def test_approx_distinct_counts_handle_empty_input_and_blank_values(spark, tmp_path):
    assert rows(national.approx_distinct_counts(spark, write_tables(tmp_path))) == [
        ("total", 0, 0, 0)
    ]
    input_dir = write_tables(
        tmp_path, violations=violations({"case_uuid": "", "employer_name": "\t"})
    )
    assert rows(national.approx_distinct_counts(spark, input_dir)) == [
        ("Ohio", 1, 1, 0),
        ("total", 1, 1, 0),
    ]


def test_status_suggestions_are_accurate_on_held_out_examples(
    spark, data_dir, tmp_path
):
    suggestions = rows(leads.suggest_status_labels(spark, data_dir, str(tmp_path)))
    is_correct = [
        known == suggested for _, _, known, suggested, _ in suggestions if known
    ]
    (metrics,) = read_csv_folder(tmp_path / "suggest_status_labels/accuracy")
    assert float(metrics["accuracy"]) == sum(is_correct) / len(is_correct) > 0.8
    assert all(
        suggested and 0 < confidence <= 1 for *_, suggested, confidence in suggestions
    )
    assert len(read_csv_folder(tmp_path / "suggest_status_labels/to_confirm")) == len(
        suggestions
    ) - len(is_correct)
    assert rows(leads.suggest_status_labels(spark, data_dir)) == suggestions


def test_status_suggestions_have_no_label_leakage(spark, tmp_path):
    base_mapping = {"state_name": "Ohio", "column_name": "case_status"}
    value_maps = [
        base_mapping | {"raw_label": "Check cleared", "canonical": "paid"},
        base_mapping | {"raw_label": "?"},
    ]
    claims = [
        {"state_name": "Iowa", "raw_status": s}
        for s in ("CHECK CLEARED!", "open", "N/A", None)
    ]
    result = leads.suggest_status_labels(
        spark, write_tables(tmp_path, value_maps=value_maps, claim_rows=claims)
    )
    assert rows(result, "raw_label", "known_label", "suggested_label") == [
        ("?", "none", "paid"),
        ("CHECK CLEARED!", None, "paid"),
        ("Check cleared", "paid", "none"),
    ]


def test_win_probability_auc_and_calibration_on_held_out_cases(
    spark, data_dir, tmp_path
):
    predictions = leads.predict_undetermined_outcomes(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert (
        predictions.win_probability.between(0, 1).all() and predictions.won.isna().any()
    )
    labeled = predictions.dropna(subset="won")
    won = labeled.won.astype(bool)
    ranks = labeled.win_probability.rank()
    auc = (ranks[won].mean() - (won.sum() + 1) / 2) / (~won).sum()
    assert auc > 0.62
    assert labeled.win_probability.mean() == pytest.approx(won.mean(), abs=0.03)
    (metrics,) = read_csv_folder(tmp_path / "predict_undetermined_outcomes/quality")
    assert float(metrics["auc"]) == pytest.approx(auc, abs=0.002)


def test_win_probability_is_independent_of_own_outcome_and_state(
    spark, small_data_dir, tmp_path
):
    other_cases = read_tables(small_data_dir)["violations"]

    def predict_win_probability(**overrides):
        case = violations(
            {
                "row_id": 0,
                "amount_claimed": 300.0,
                "employer_name": "Lone Inc",
                **overrides,
            }
        )
        input_dir = write_tables(tmp_path, violations=other_cases + case)
        predictions_df = leads.predict_undetermined_outcomes(spark, input_dir)
        return predictions_df.where("case_uuid = 'c0'").first().win_probability

    assert predict_win_probability(case_status="paid") == predict_win_probability(
        case_status="dismissed", state_name="Utah"
    )


def test_win_probability_defaults_to_half_without_labeled_cases(spark, tmp_path):
    input_dir = write_tables(tmp_path, violations=violations({"amount_claimed": -1.0}))
    assert rows(leads.predict_undetermined_outcomes(spark, input_dir)) == [
        ("c0", "Ohio", None, 0.5)
    ]
