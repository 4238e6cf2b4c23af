"""Helpers for building small test corpora. All texts here and in the tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which are numbered from 0."""
    values = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, values, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus a map column with a dotted name."""
    return df.withColumns(
        {**dict.fromkeys(names, lit("mine")), "odd.name": create_map(lit(1), lit(2))}
    )


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Return ``n_words`` random words drawn from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words
