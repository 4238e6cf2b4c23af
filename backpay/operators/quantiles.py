"""Exact quantiles for groups of any size, usually in a single pass given precomputed sketches.

Spark's built-in ``percentile`` holds all values of a group in one task's memory. This module instead uses
KLL sketches, which can be stored and merged, to bracket each target rank. One pass then counts values in
bands (contiguous value ranges), distinguishing individual values only inside the brackets. The counts are
exact, so they determine which band contains each rank.

If a rank falls outside its bracket, the band that contains it becomes the bracket for another pass.
A bracket with too many values to rank is split into equal-width bins, which may also need another pass.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from backpay.functions.conditions import any_of, first_match, is_true
from backpay.operators.joins import join_materialized
from backpay.sources.storage import materialize

# A sketch of this size takes under 50 KB, and its normalized rank error rarely exceeds RANK_MARGIN.
_SKETCH_SIZE = 2_048
RANK_MARGIN = 0.002

# Maximum number of values to rank individually. Larger brackets are first split into CELLS equal-width bins.
RANKED_ROWS = 200_000
CELLS = 16_384


@dataclass(frozen=True)
class Quantile:
    """The exact quantile ``p`` of a column's non-null values, with linear interpolation."""

    column: str
    p: float


def median(column: str) -> Quantile:
    """Return the 0.5 quantile: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


def build_sketches(*columns: str) -> dict[str, Column]:
    """Return a KLL sketch aggregate expression for each column, keyed by ``<column>_sketch``."""
    return {
        f"{name}_sketch": kll_sketch_agg_double(col(name).cast("double"), _SKETCH_SIZE)
        for name in columns
    }


def find_bands(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Sequence[Quantile],
    sketches: DataFrame | None,
) -> DataFrame:
    """Find the bands of each group's sorted values that ``interpolate`` needs to compute the quantiles.

    ``sketches`` holds the ``by`` columns and the output of ``build_sketches``, per group or at any finer
    grain. It must cover every group that has values, but a stale sketch only costs an extra pass.
    Without sketches, all distinct values are ranked, which is suitable for up to ``RANKED_ROWS`` values.
    """
    measures = list(dict.fromkeys(q.column for q in quantiles))
    numeric_df = df.withColumns({name: col(name).cast("double") for name in measures})
    values_df = _unpivot_measures(numeric_df, by, measures).dropna(subset="_value")
    search = _QuantileSearch(quantiles)
    if sketches is None:
        return search.rank(
            values_df.withColumn("_open", search.asked()), [col("_value")]
        ).select("*", "_group.*")

    merge_exprs = (
        kll_merge_agg_double(f"{name}_sketch", _SKETCH_SIZE).alias(name)
        for name in measures
    )
    brackets_df = search.brackets(
        _unpivot_measures(sketches.groupBy(*by).agg(*merge_exprs), by, measures)
    )
    passes = []
    while not passes or not passes[-1].where(search.is_unsettled()).isEmpty():
        # Sketch merging is nondeterministic, so materialize the brackets to keep them consistent across tasks.
        passes.append(
            materialize(
                search.count(values_df, materialize(brackets_df, "brackets")), "bands"
            )
        )
        brackets_df = search.next_brackets(passes[-1])
    return reduce(DataFrame.union, passes).select("*", "_group.*")


def interpolate(quantile: Quantile) -> Column:
    """Return an aggregate expression that computes a quantile from a group's ``find_bands`` rows."""
    position = when(
        col("_group._measure") == quantile.column, _quantile_position(quantile.p)
    )
    low, high = (
        F.max(_value_at_rank(rank)) for rank in (floor(position), ceil(position))
    )
    weight = F.max(position % 1)
    return when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def _unpivot_measures(
    df: DataFrame, by: Sequence[str], measures: list[str]
) -> DataFrame:
    """Unpivot the measures to long format. Keys are wrapped in a struct to make joins null-safe."""
    unpivoted_df = df.unpivot(list(by), measures, "_measure", "_value")
    return unpivoted_df.select(struct(*by, "_measure").alias("_group"), "_value")


def _quantile_position(p: float) -> Column:
    """Return the zero-based fractional rank of quantile ``p``."""
    return (col("_count") - 1) * p


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a rank if it is the band's first or last, or lies in a constant band; else null."""
    first = col("_rank")
    last = col("_rank") + col("_size") - 1
    is_highest = (rank == last) | rank.between(first, last) & (
        col("_low") == col("_high")
    )
    return when(rank == first, col("_low")).when(is_highest, col("_high"))


class _QuantileSearch:
    """Iterative quantile search. Each group has a bracket per unresolved quantile, and null for the rest."""

    def __init__(self, quantiles: Sequence[Quantile]):
        self._shares = list(dict.fromkeys(q.p for q in quantiles))
        self._measures = [
            [q.column for q in quantiles if q.p == p] for p in self._shares
        ]
        self._brackets = [f"_bracket_{number}" for number in range(len(self._shares))]

    def asked(self) -> Column:
        """Return a boolean array indicating which quantiles are requested for the group's measure."""
        return array(
            *(col("_group._measure").isin(*measures) for measures in self._measures)
        )

    def brackets(self, sketches: DataFrame) -> DataFrame:
        sketch = col("_value")
        n_values = kll_sketch_get_n_double(sketch)

        def estimate_bracket(number: int, p: float) -> Column:
            probabilities = (max(p - RANK_MARGIN, 0.0), min(p + RANK_MARGIN, 1.0))
            bounds = (
                kll_sketch_get_quantile_double(sketch, lit(prob))
                for prob in probabilities
            )
            return when(
                self.asked()[number] & (n_values > 0),
                _bracket(*bounds, n_values * 2 * RANK_MARGIN),
            )

        return sketches.select(
            "_group", *(estimate_bracket(*entry) for entry in enumerate(self._shares))
        ).toDF("_group", *self._brackets)

    def count(self, values_df: DataFrame, brackets_df: DataFrame) -> DataFrame:
        """Run one counting pass. Each bracket bound gets its own band, so heavy ties resolve immediately."""
        value = col("_value")
        brackets = [col(name) for name in self._brackets]
        bounds = [bracket[side] for bracket in brackets for side in ("low", "high")]
        bound_flags = (
            is_true(cond).cast("int")
            for bound in bounds
            for cond in (value >= bound, value > bound)
        )

        def assign_bin(bracket: Column) -> Column:
            fraction = try_divide(
                value / 2 - bracket.low / 2, bracket.high / 2 - bracket.low / 2
            )
            return when(bracket["size"] <= RANKED_ROWS, value).otherwise(
                rint(fraction * CELLS)
            )

        bin_key = first_match(
            ((b.low < value) & (value < b.high), assign_bin(b)) for b in brackets
        )
        flagged_df = brackets_df.withColumn("_open", array(*map(isnotnull, brackets)))
        joined_df = join_materialized(values_df, flagged_df, ["_group"]).dropna(
            subset="_open"
        )
        return self.rank(joined_df, [reduce(operator.add, bound_flags), bin_key])

    def rank(self, values_df: DataFrame, band_keys: list[Column]) -> DataFrame:
        """Count the values in each band and keep the bands that contain a target rank."""
        window = Window.partitionBy("_group")
        size = col("_size")
        return (
            values_df.groupBy("_group", "_open", *band_keys)
            .agg(
                F.count("*").alias("_size"),
                F.min("_value").alias("_low"),
                F.max("_value").alias("_high"),
            )
            .select("_group", "_open", "_size", "_low", "_high")
            .withColumn("_rank", F.sum(size).over(window.orderBy("_low")) - size)
            .withColumn("_count", F.sum(size).over(window))
            .where(any_of(self._holds(number) for number in range(len(self._shares))))
        )

    def is_unsettled(self) -> Column:
        """Return whether a band contains a target rank whose value is still unresolved."""
        return any_of(self._hides(number) for number in range(len(self._shares)))

    def next_brackets(self, bands_df: DataFrame) -> DataFrame:
        """Convert unresolved bands to brackets. Each quantile has at most one, as band endpoints are known."""
        bracket = _bracket(col("_low"), col("_high"), col("_size"))
        bracket_exprs = (
            F.max(when(self._hides(n), bracket)).alias(name)
            for n, name in enumerate(self._brackets)
        )
        return bands_df.where(self.is_unsettled()).groupBy("_group").agg(*bracket_exprs)

    def _ranks_within(self, number: int) -> list[tuple[Column, Column]]:
        """Return an unresolved quantile's floor and ceiling ranks, each with whether the band contains it."""
        position = _quantile_position(self._shares[number])
        first = col("_rank")
        ranks = (floor(position), ceil(position))
        return [
            (r, col("_open")[number] & r.between(first, first + col("_size") - 1))
            for r in ranks
        ]

    def _holds(self, number: int) -> Column:
        return any_of(in_band for _, in_band in self._ranks_within(number))

    def _hides(self, number: int) -> Column:
        return any_of(
            in_band & isnull(_value_at_rank(rank))
            for rank, in_band in self._ranks_within(number)
        )


def _bracket(low: Column, high: Column, size: Column) -> Column:
    return struct(
        low.alias("low"), high.alias("high"), size.cast("double").alias("size")
    )
