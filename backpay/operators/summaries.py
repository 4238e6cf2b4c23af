"""Grouped summary statistics: standard aggregates, exact quantiles and histograms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from backpay.operators import quantiles
from backpay.operators.joins import has_at_most_rows
from backpay.operators.quantiles import (
    Quantile,
    find_bands,
    interpolate,
    median,
    build_sketches,
)
from backpay.sources.storage import materialize

Metrics = Mapping[str, Column | Quantile]


def describe(column: str, suffix: str) -> Metrics:
    """Return mean, sample standard deviation, min, max and quartile metrics, named like ``mean_<suffix>``."""
    metrics = {
        "mean": avg(column),
        "stddev": when(F.count(column) > 1, stddev_samp(column)),
        "min": F.min(column).cast("double"),
        "q1": Quantile(column, 0.25),
        "median": median(column),
        "q3": Quantile(column, 0.75),
        "max": F.max(column).cast("double"),
    }
    return {f"{name}_{suffix}": metric for name, metric in metrics.items()}


def summarize(
    df: DataFrame,
    by: Sequence[str],
    figures: Metrics,
    sketches: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Aggregate like ``groupBy(by).agg(figures)``, with support for exact ``Quantile`` metrics.

    Quantiles need a sketching pass and a counting pass, so ``df`` is materialized: select only the required
    columns. Set ``stored`` if ``df`` only selects from materialized tables, so both passes read those without
    a copy. Precomputed ``sketches``, per group or at a finer grain, skip the first pass.
    """
    quantile_metrics = {
        name: q for name, q in figures.items() if isinstance(q, Quantile)
    }
    aggregates = {
        name: metric for name, metric in figures.items() if name not in quantile_metrics
    }

    def aggregate(input_df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        return input_df.groupBy(*by).agg(
            *(expr.alias(name) for name, expr in exprs.items())
        )

    if not quantile_metrics:
        return aggregate(df, aggregates)

    values_df = materialize(df, "values") if sketches is None and not stored else df
    if sketches is None and not has_at_most_rows(values_df, quantiles.RANKED_ROWS):
        sketch_exprs = build_sketches(*(q.column for q in quantile_metrics.values()))
        totals_df = sketches = materialize(
            aggregate(values_df, aggregates | sketch_exprs), "sketches"
        )
    else:
        totals_df = aggregate(values_df, aggregates) if aggregates else None
    partials_df = find_bands(values_df, by, list(quantile_metrics.values()), sketches)
    partials_df = (
        partials_df
        if totals_df is None
        else partials_df.unionByName(totals_df, allowMissingColumns=True)
    )
    return aggregate(
        partials_df,
        {
            n: (
                interpolate(quantile_metrics[n])
                if n in quantile_metrics
                else first(n, True)
            )
            for n in figures
        },
    )


def combine_summaries(summaries_df: DataFrame, count: str, suffix: str) -> DataFrame:
    """Merge partial ``describe`` results into one row with the overall ``count``, mean, stddev, min and max."""
    n = col(count)
    mean, stddev, low, high = (
        col(f"{name}_{suffix}") for name in ("mean", "stddev", "min", "max")
    )
    global_window = Window.partitionBy()
    # Clamp means to [min, max] so that rounding errors cannot give identical values a nonzero variance.
    clamped_mean = greatest(low, least(mean, high))
    weighted_mean = try_divide(
        F.sum(n * clamped_mean).over(global_window), F.sum(n).over(global_window)
    )
    grand_mean = greatest(
        F.min(low).over(global_window),
        least(weighted_mean, F.max(high).over(global_window)),
    )
    sum_of_squares = (n - 1) * coalesce(stddev, lit(0.0)) ** 2 + n * (
        clamped_mean - col("_mean")
    ) ** 2
    return summaries_df.withColumn("_mean", grand_mean).agg(
        coalesce(F.sum(n), lit(0)).alias(count),
        F.max("_mean").alias(f"mean_{suffix}"),
        when(F.sum(n) > 1, sqrt(F.sum(sum_of_squares) / (F.sum(n) - 1))).alias(
            f"stddev_{suffix}"
        ),
        F.min(low).alias(f"min_{suffix}"),
        F.max(high).alias(f"max_{suffix}"),
    )


@dataclass(frozen=True)
class Bins:
    """Right-closed histogram bins, ``(lo, hi]``, with label templates.

    ``include_lowest`` includes the lowest edge, such as an amount of zero, in the first bin.
    """

    edges: tuple[int, ...]
    label: str
    last_label: str
    include_lowest: bool = False

    def count(self, column: str) -> Column:
        """Return an aggregate expression for the array of counts per bin."""
        value = col(column)
        bin_conditions = [
            (value > lo) & (value <= hi) for lo, hi in pairwise(self.edges)
        ]
        if self.include_lowest:
            bin_conditions[0] |= value == self.edges[0]
        return array(*map(count_if, bin_conditions))

    def add(self, column: str) -> Column:
        """Return an aggregate expression for the element-wise sum of arrays produced by ``count``."""
        sums = (F.sum(get(column, index)) for index in range(len(self.edges) - 1))
        return array(*(coalesce(count, lit(0)) for count in sums))

    def histogram(self, counts: Column) -> Column:
        """Convert counts to an array of labeled bins. Shares exclude out-of-range values."""
        labels = [
            self.label.format(lo=lo, hi=hi) for lo, hi in pairwise(self.edges[:-1])
        ]
        labels.append(self.last_label.format(lo=self.edges[-2]))
        edges = lit(list(self.edges)).cast("array<bigint>")
        total = F.aggregate(counts, lit(0).cast("bigint"), lambda acc, n: acc + n)
        return transform(
            counts,
            lambda n, i: struct(
                (i + 1).alias("bin_no"),
                get(edges, i).alias("lower_edge"),
                get(edges, i + 1).alias("upper_edge"),
                get(lit(labels), i).alias("label"),
                n.alias("total_cases"),
                try_divide(n, total).alias("share"),
            ),
        )


def histogram(
    df: DataFrame, column: str, bins: Bins, counted: bool = False
) -> DataFrame:
    """Return one row per bin with its count and share, including empty bins.

    ``column`` holds raw values or, if ``counted`` is true, arrays pre-aggregated with ``Bins.count``.
    """
    counts_df = df.agg(
        (bins.add(column) if counted else bins.count(column)).alias("counts")
    )
    return counts_df.select(inline(bins.histogram(col("counts"))))


def split_counts_by_flag(
    df: DataFrame, flag: str, subset_column: str, total_column: str
) -> DataFrame:
    """Sum two count columns into a row with ``flag`` true for the subset and one with it false for the rest."""
    n_subset, n_total = (
        coalesce(F.sum(name), lit(0)) for name in (subset_column, total_column)
    )
    flag_structs = (
        struct(
            lit(flag_value).alias(flag),
            count.alias("total_cases"),
            try_divide(count, n_total).alias("share"),
        )
        for flag_value, count in {True: n_subset, False: n_total - n_subset}.items()
    )
    return df.agg(array(*flag_structs).alias("halves")).select(inline("halves"))
