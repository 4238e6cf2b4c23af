"""Tests comparing exact quantiles computed via sketches with a sort-based reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from backpay.errors import SettingsError
from backpay.operators import quantiles
from backpay.operators.quantiles import Quantile, build_sketches
from backpay.operators.summaries import describe, combine_summaries, summarize
from backpay.plans.national import amount_percentiles
from backpay.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    rows,
    violations,
    write_tables,
)

PROBABILITIES = (0, 0.25, 0.5, 0.75, 0.999, 1)
QUANTILES = {f"q{i}": Quantile("x", p) for i, p in enumerate(PROBABILITIES)}


def reference_quantiles(groups: dict) -> list[tuple]:
    def interpolate(values: list[float], p: float) -> float:
        position = (len(values) - 1) * p
        low = values[math.floor(position)]
        high = values[math.ceil(position)]
        weight = position % 1
        return low if low == high else low * (1 - weight) + high * weight

    sorted_groups = {
        name: sorted(x for x in values if x is not None)
        for name, values in groups.items()
    }
    return [
        (name, *(interpolate(values, p) for p in PROBABILITIES))
        for name, values in sorted_groups.items()
        if values
    ]


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = random.Random(3)
    return {
        "heavy tail": [round(rng.lognormvariate(7, 2), 2) for _ in range(30_001)],
        "heavy ties": [
            rng.choice([0.0] * 4 + [500.0] * 5 + [rng.uniform(-9, 2_000)])
            for _ in range(20_000)
        ],
        "all equal": [0.1] * 5_000,
        "extreme": [
            rng.choice([-math.inf, math.inf, -1e308, 1e308, rng.random()])
            for _ in range(9_000)
        ],
        None: [3.0, None, 1.0],
        "no values": [None],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    records = [
        (name, i % 5, x)
        for name, group_values in groups.items()
        for i, x in enumerate(group_values)
    ]
    return materialize(
        make_df(spark, records, "name string, part int, x double").repartition(4),
        "values",
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Spy on ``_QuantileSearch.count``, recording one entry per pass over the data."""
    calls = []
    original_count = quantiles._QuantileSearch.count
    monkeypatch.setattr(
        quantiles._QuantileSearch,
        "count",
        lambda *args: calls.append(1) or original_count(*args),
    )
    return calls


def test_precomputed_partial_sketches_need_single_pass(
    groups, values, passes, monkeypatch
):
    # Double the default margin so that random sketch error cannot cause a bracket to miss its quantile.
    monkeypatch.setattr(quantiles, "RANK_MARGIN", 0.004)
    sketches_df = materialize(
        summarize(values, ["name", "part"], build_sketches("x")), "sketches"
    )
    assert_same_rows(
        rows(summarize(values, ["name"], QUANTILES, sketches_df)),
        reference_quantiles(groups),
    )
    assert len(passes) == 1


def test_widens_brackets_that_miss_target_rank(groups, values, passes):
    stale_sketches_df = summarize(
        values.withColumn("x", col("x") * 3 + 40), ["name"], build_sketches("x")
    )
    assert_same_rows(
        rows(summarize(values, ["name"], QUANTILES, stale_sketches_df)),
        reference_quantiles(groups),
    )
    assert len(passes) == 2


def test_narrows_oversized_brackets_by_bucketing(groups, values, passes, monkeypatch):
    monkeypatch.setattr(quantiles, "RANKED_ROWS", 10)
    monkeypatch.setattr(quantiles, "CELLS", 16)
    result_df = summarize(values, ["name"], {"n": count("x"), **QUANTILES})
    assert_same_rows(
        rows(result_df.where("n > 0").drop("n")), reference_quantiles(groups)
    )
    assert len(passes) > 1 and rows(result_df.where("n = 0")) == [
        ("no values", 0, *[None] * len(PROBABILITIES))
    ]


@pytest.mark.parametrize(
    "names", [("heavy tail", "heavy ties", "no values"), ("all equal",)]
)
def test_combined_partial_summaries_match_overall_statistics(groups, values, names):
    aggregations = {
        name: agg
        for name, agg in describe("x", "x").items()
        if not isinstance(agg, Quantile)
    }
    partial_df = summarize(
        values.where(col("name").isin(*names)),
        ["name", "part"],
        {"n": count("x"), **aggregations},
    )
    all_values = np.array([x for name in names for x in groups[name] if x is not None])
    expected = (
        len(all_values),
        all_values.mean(),
        all_values.std(ddof=1),
        all_values.min(),
        all_values.max(),
    )
    assert rows(combine_summaries(partial_df, "n", "x")) == [
        pytest.approx(expected, rel=1e-12, abs=1e-16)
    ]


def test_different_percentiles_reuse_persisted_sketches(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        violations=violations(*({"amount_paid": 1.0 + n} for n in range(101))),
    )
    assert rows(amount_percentiles(spark, input_dir, str(tmp_path), [50])) == [
        ("Ohio", 51.0),
        ("total", 51.0),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert rows(amount_percentiles(spark, input_dir, str(tmp_path), [0, 75]))[0] == (
        "Ohio",
        1.0,
        76.0,
    )
    assert mtimes_before and get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(SettingsError):
        amount_percentiles(spark, input_dir, percents=[101])
