"""Tests comparing the skew-handling operators with plain Python on small datasets with a hot key."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    spark_partition_id,
)

from backpay.operators.components import connected_components
from backpay.operators.joins import HotKeys, LookupTable, join_materialized
from backpay.operators.layout import promote_header
from backpay.operators.ordered import (
    block_index,
    concat_distinct,
    forward_fill,
    join_numbered,
    keep_first,
    number_rows,
    number_sorted,
)
from backpay.operators.profile import cast_inferred, drop_empty_columns
from backpay.operators.quantiles import Quantile
from backpay.operators.summaries import Bins, histogram, summarize
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    rows,
    make_sheet_rows,
)

LINE_SCHEMA = "key string, row_no bigint, value string"


def random_lines(seed: int, n: int = 90) -> list[tuple]:
    rng = random.Random(seed)
    keys = rng.choices(["hot", "a", "b", f"only{seed}", None], [6, 1, 1, 1, 1], k=n)
    values = rng.choices(["x", "y", "", None], [1, 1, 1, 12], k=n)
    return list(zip(keys, rng.sample(range(2 * n), n), values))


def sort_by_row_no(records: list[tuple]) -> list[tuple]:
    return sorted(records, key=lambda record: record[1])


class TestAtUsualLimits:
    def test_forward_fill(self, spark):
        last_value_by_key, expected = {}, []
        for key, row_no, value in sort_by_row_no(random_lines(1)):
            last_value_by_key[key] = (
                last_value_by_key.get(key) if value is None else value
            )
            expected.append((key, row_no, last_value_by_key[key]))
        df = make_df(spark, random_lines(1), LINE_SCHEMA)
        for in_blocks in (True, False):
            assert_same_rows(
                rows(forward_fill(df, ["value"], ["key"], in_blocks=in_blocks)),
                expected,
            )

    def test_row_numbering(self, spark):
        records = [record for record in random_lines(2) if record[0]]
        key_counts, expected = Counter(), []
        for record in sort_by_row_no(records):
            expected.append((*record, key_counts[record[0]]))
            key_counts[record[0]] += 1
        df = make_df(spark, records, LINE_SCHEMA)
        assert_same_rows(
            rows(number_rows(df, ["key"], "row_no", "n", block_index("row_no"))),
            expected,
        )
        assert_same_rows(rows(number_sorted(df, ["key"], ["row_no"], "n")), expected)

    def test_many_to_many_join(self, spark):
        left = random_lines(3, 40)
        right = random_lines(4, 40)
        expected = []
        for left_row in left:
            matches = [
                other[1]
                for other in sort_by_row_no(right)
                if left_row[0] and other[0] == left_row[0]
            ]
            expected += [
                (*left_row, right_row_no, n)
                for n, right_row_no in enumerate(matches or [None])
            ]
        right_df = make_df(spark, right, LINE_SCHEMA).select(
            "key", "row_no", col("row_no").alias("partner")
        )
        joined_df = join_numbered(
            make_df(spark, left, LINE_SCHEMA), right_df, ["key"], "row_no", "n"
        )
        assert_same_rows(rows(joined_df), expected)

    def test_lookup_join(self, spark):
        entries = {"hot": 1, "a": 2, "unused": 3}
        lookup_df = make_df(spark, [*entries.items(), (None, 4)], "key string, n int")
        df = make_df(spark, random_lines(5), LINE_SCHEMA)
        for joined_df in (
            LookupTable(lookup_df, ["key"]).attach_to(df),
            join_materialized(df, lookup_df, ["key"]),
        ):
            assert_same_rows(
                rows(joined_df),
                [(*record, entries.get(record[0])) for record in random_lines(5)],
            )

    def test_quantiles(self, spark):
        rng = random.Random(6)
        groups = {
            "spread": [
                rng.lognormvariate(6, 3) * rng.choice([1, 1, -1]) for _ in range(400)
            ],
            "crowded": [1000 + rng.random() / 1e5 for _ in range(301)],
            "ties": rng.choices([0.0, -0.0, 5.0, 5.01], k=100),
            "single": [7.0],
            None: [1.0, 2.0, 4.0, 10.0],
        }
        records = [
            (key, value) for key, group in groups.items() for value in [*group, None]
        ]
        probabilities = (0, 0.1, 0.25, 0.5, 0.75, 1)
        aggregations = {"n": count("x")} | {
            f"q{n}": Quantile("x", p) for n, p in enumerate(probabilities)
        }
        df = make_df(spark, [*records, ("empty", None)], "key string, x double")
        expected = [
            (key, len(v), *np.quantile(v, probabilities).tolist())
            for key, v in groups.items()
        ]
        expected.append(("empty", 0, *[None] * len(probabilities)))
        assert_same_rows(rows(summarize(df, ["key"], aggregations)), expected)

    def test_connected_components_of_long_chain_and_star(self, spark):
        chain = random.Random(7).sample([f"c{n}" for n in range(120)], 120)
        spokes = [f"s{n}" for n in range(80)]
        edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes)]
        edges += [("x", "y"), ("y", "x"), ("self", "self"), ("lone", None)]
        components_df = connected_components(
            make_df(spark, edges, "a string, b string")
        )
        grouped_df = components_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        assert rows(grouped_df, "nodes") == [
            (sorted(chain),),
            (["hub", *sorted(spokes)],),
            (["x", "y"],),
        ]


@pytest.mark.usefixtures("tiny_limits")
class TestWhenSplitting(TestAtUsualLimits):
    def test_large_lookup_is_not_broadcast(self, spark):
        assert not LookupTable(spark.range(3), ["id"]).is_small

    def test_header_after_preamble_applies_to_all_later_blocks(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr("backpay.operators.layout._MAX_HEADER_COPIES", 3)
        cells = (
            [["banner"]] * 5 + [["Amount Due", "Key"]] + [[str(n)] for n in range(30)]
        )
        sheet_df = spark.createDataFrame(
            make_arrow_table("export_rows", make_sheet_rows("Ohio", cells))
        )
        result_df = promote_header(sheet_df, "Key", ["amount_due"])
        assert rows(result_df, "row_no", "amount_due") == [
            (6 + n, str(n)) for n in range(30)
        ]

    def test_hot_key_is_distributed_across_partitions(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        facts_df = session.range(800).withColumn("key", lit(0))
        joined_df = HotKeys(["key"], facts_df).join(
            facts_df, session.range(5).toDF("key")
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert max(rows(partition_counts_df, "count")) < (200,)


def test_keep_first_returns_entire_first_row_per_key(spark):
    records = [("a", 2, "later"), ("a", 1, None), (None, 4, "x"), (None, 3, "y")]
    deduplicated_df = keep_first(
        make_df(spark, records, LINE_SCHEMA), ["key"], "row_no"
    )
    assert rows(deduplicated_df) == [(None, 3, "y"), ("a", 1, None)]


def test_concat_distinct_preserves_first_occurrence_order(spark):
    df = make_df(
        spark,
        [("k", 3, "b"), ("k", 2, "a"), ("k", 1, "b"), ("k", 0, None)],
        LINE_SCHEMA,
    )
    assert rows(concat_distinct(df, ["key"], "value", "row_no")) == [("k", "b,a")]


def test_histogram_bins_are_left_open_and_right_closed(spark):
    df = make_df(spark, [(0.0,), (100.0,), (100.01,), (1e6,), (None,)], "x double")
    bins = Bins((0, 100, 1000, 9999), "{lo}-{hi}", "{lo:,}+")
    assert rows(histogram(df, "x", bins)) == [
        (1, 0, 100, "0-100", 1, 0.5),
        (2, 100, 1000, "100-1000", 1, 0.5),
        (3, 1000, 9999, "1,000+", 0, 0.0),
    ]
    include_lowest_df = histogram(df, "x", replace(bins, include_lowest=True))
    assert rows(include_lowest_df, "bin_no", "total_cases") == [(1, 2), (2, 1), (3, 0)]


def test_inferred_type_fits_all_column_values(spark):
    records = [
        ("1", " $1,200 ", "3/9/21", "5", "NA"),
        ("no", "N/A", "20210309", "five", None),
    ]
    df = make_df(spark, records, "a string, b string, c string, d string, e string")
    typed_df = cast_inferred(df, df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "boolean",
        "double",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert rows(typed_df, "a", "b", "e") == [(False, None, None), (True, 1200.0, None)]
    assert drop_empty_columns(typed_df).columns == ["a", "b", "c", "d"]
