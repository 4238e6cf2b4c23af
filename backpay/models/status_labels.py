"""Suggest a canonical status for unmapped labels and notes.

Each text feature votes for the statuses of the examples that share it, weighted by how strongly those
examples agree. Filler such as "per clerk" occurs across all statuses and so carries little weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    equal_null,
    explode,
    get,
    inline_outer,
    isnotnull,
    left,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from backpay.functions.text import is_blank
from backpay.operators.joins import LookupTable
from backpay.operators.labels import get_latest_entries
from backpay.schema import STATUSES

_LABEL_KEY = ["state_name", "raw_label"]
_SHARPNESS = 3


def get_known_labels(value_maps: DataFrame) -> DataFrame:
    """Return the status entries of the value maps, using ``none`` for entries without a target."""
    entries = get_latest_entries(value_maps).where(col("column_name") == "case_status")
    return entries.select(
        *_LABEL_KEY, coalesce("canonical", lit("none")).alias("known_label")
    )


def find_unmapped_labels(claims: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the distinct raw statuses that are neither canonical nor among the examples."""
    distinct_labels = claims.select(
        "state_name", col("raw_status").alias("raw_label")
    ).distinct()
    label = col("raw_label")
    return distinct_labels.where(~is_blank(label) & ~label.isin(*STATUSES)).join(
        examples, _LABEL_KEY, "anti"
    )


def _extract_features(labels: DataFrame) -> DataFrame:
    """Return one row per unigram, bigram and word prefix of a label, plus its initials, since many codes
    are acronyms. Every label also gets the empty feature, so it always receives a vote.
    """
    words = col("words")

    def map_words(func) -> Column:
        return transform(words, func)

    features = concat(
        words,
        map_words(lambda word, i: concat_ws(" ", word, get(words, i + 1))),
        map_words(lambda word: concat(left(word, lit(4)), lit("*"))),
        array(array_join(map_words(lambda word: left(word, lit(1))), ""), lit("")),
    )
    return labels.withColumn(
        "words", regexp_extract_all(lower("raw_label"), lit(r"\p{L}+|\p{N}+"), 0)
    ).select(*labels.columns, explode(array_distinct(features)).alias("feature"))


def suggest_labels(examples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return a suggested label and confidence for each target and, using leave-one-out, for each example."""
    # The collected list is bounded: each feature has at most one count per target label in the value maps.
    feature_counts = (
        _extract_features(examples)
        .groupBy("feature", col("known_label").alias("label"))
        .count()
        .groupBy("feature")
        .agg(
            collect_list(struct("label", "count")).alias("tallies"),
            F.sum("count").alias("n"),
        )
    )
    label_features = _extract_features(
        examples.unionByName(targets, allowMissingColumns=True)
    )
    n_with_label = col("count") - equal_null("label", "known_label").cast("int")
    n_with_feature = col("n") - isnotnull("known_label").cast("int")
    # Integer votes keep the score independent of summation order.
    vote = when(
        n_with_label > 0,
        ceil(F.pow(n_with_label / (n_with_feature + 0.5), _SHARPNESS) * 1e9),
    )
    best = F.max(when(isnotnull("score"), struct("score", "label")))
    return (
        LookupTable(feature_counts, ["feature"])
        .attach_to(label_features)
        .select("*", inline_outer("tallies"))
        .groupBy(*_LABEL_KEY, "known_label", "label")
        .agg(F.sum(vote).alias("score"))
        .groupBy(*_LABEL_KEY, "known_label")
        .agg(
            best.label.alias("suggested_label"),
            (best.score / F.sum("score")).alias("confidence"),
        )
    )


def held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the example count and the leave-one-out accuracy."""
    is_correct = equal_null("known_label", "suggested_label").cast("int")
    examples = suggestions.dropna(subset="known_label")
    return examples.agg(
        count("*").alias("n_examples"), avg(is_correct).alias("accuracy")
    )
