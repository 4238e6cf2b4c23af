"""Score how predictable each document is under a language model trained on the corpus itself.

A context-mixing compressor processes its input sequentially, so it cannot be distributed. This module
builds the same model from additive statistics: the corpus is reduced to distinct fragments, these are
reduced to distinct byte events, and the mixer is trained online on each shard of events. The bit cost of
each event and fragment is then computed once, regardless of frequency, giving a word's byte-level cost.
Words that can be predicted from the previous two, using either the document so far or the corpus, incur
only the cost of the prediction.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    log10,
    pmod,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from backpay.llm.batches import Ragged
from backpay.llm.context_mixing import (
    LONG_ORDERS,
    SHORT_ORDERS,
    SHORT_SLOTS,
    Mixer,
    byte_events,
    gather_evidence,
    long_contexts,
    short_counter_updates,
)
from backpay.llm.fragments import cut_fragments, describe_fragment, hash_fragments
from backpay.llm.tallies import EncodedUnits, count_units, sum_unit_values
from backpay.llm.word_guesses import (
    count_prediction_states,
    predict_words,
    fit_outcome_costs,
    compute_prediction_costs,
)
from backpay.operators.joins import join_materialized
from backpay.sources.storage import materialize_and_clean_up, materialize

EVENTS_PER_SHARD = 60_000


def score_documents(
    docs: DataFrame, training: Column, smoothing: float = 0.1, passes: int = 1
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score the full ``text`` of every row.

    Texts are tokenized into ASCII-lowercased words plus an end-of-text token. Returns for each row:

    - ``doc_id``, and ``held_out``, which is true where ``training`` is false or null;
    - ``score``: the log10 probability under the context-mixing model, with ``n_bytes`` (word separators
      and the end-of-text token are one byte each), ``bits_per_byte`` and ``n_guessed`` (predicted words);
    - ``base_score``: the log10 probability under a word unigram model with additive ``smoothing``,
      with ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    The byte mixer is trained for ``passes`` epochs over all training events. During scoring, only the word
    predictors adapt to a text, and their state is reset afterwards. A passage that repeats within the text
    or occurs in another training text therefore has a low cost, and held-out texts never affect other scores.

    A null or empty text consists of just the end-of-text token. Duplicate rows are each trained on and
    scored. Without training rows, every bit has probability 0.5. Other columns are ignored, and empty
    input produces empty output. Words are identified by 64-bit hashes.
    """
    rows = docs.select(
        "doc_id", "text", when(training, 1).otherwise(0).alias("trained")
    )
    row_key = concat_ws(":", "trained", "doc_id", F.hex(xxhash64("text")))
    rows = rows.withColumn("row_key", row_key)
    return materialize_and_clean_up(
        lambda: _score_rows(rows, smoothing, passes), "scores"
    )


def _score_rows(rows: DataFrame, smoothing: float, passes: int) -> DataFrame:
    predictions_df = materialize(predict_words(rows), "guesses")
    fragments = materialize_and_clean_up(
        lambda: _compute_fragment_costs(rows, passes), "fragment-prices"
    )
    train_count = col("trained")
    word_count = col("word_count")
    ends_text = col("ends_text")
    n_words, n_end_tokens, vocab_size = fragments.agg(
        coalesce(F.sum(when(word_count > 0, train_count)), lit(0)),
        coalesce(F.sum(when(ends_text, train_count)), lit(0)),
        # A word has a mid-text and an end-of-text fragment. Count the latter only if the former is unseen in training.
        count_if(
            (word_count > 0)
            & when(ends_text, train_count == word_count).otherwise(train_count > 0)
        ),
    ).first()
    n_train_tokens = n_words + n_end_tokens
    end_in_vocab = int(n_end_tokens > 0)
    smoothed_total = n_train_tokens + smoothing * (vocab_size + end_in_vocab + 1)

    def unigram_score(occurrences: Column) -> Column:
        return log10((occurrences + smoothing) / smoothed_total)

    metrics_df = fragments.select(
        "unit",
        "seen",
        "n_bytes",
        "bits",
        word_count.isNotNull().cast("byte").alias("n_words"),
        when(word_count > 0, 1).otherwise(0).cast("byte").alias("n_known"),
        when(word_count.isNotNull(), unigram_score(word_count))
        .otherwise(0)
        .alias("base_score"),
    )
    totals_df = join_materialized(
        sum_unit_values(rows, hash_fragments, metrics_df),
        _compute_saved_bits(predictions_df, fragments),
        ["row_key"],
    )
    return totals_df.withColumn("bits", col("bits") - col("saved_bits")).select(
        "doc_id",
        (train_count == 0).alias("held_out"),
        (col("n_words") + 1).cast("long").alias("n_tokens"),
        (col("n_known") + end_in_vocab).cast("long").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + unigram_score(lit(n_end_tokens))).alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        col("n_bytes").cast("long"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        "n_guessed",
    )


def _compute_saved_bits(predictions_df: DataFrame, fragments: DataFrame) -> DataFrame:
    """Materialize, per distinct row, the bits saved by word prediction over encoding every word byte by byte."""

    def encode_units(unit_lists: pa.ListArray) -> EncodedUnits:
        codes, uniques = pd.factorize(unit_lists.flatten().to_numpy())
        return EncodedUnits(
            uniques,
            Ragged(
                codes, unit_lists.offsets.to_numpy() - unit_lists.offsets[0].as_py()
            ),
        )

    avoided_costs_df = sum_unit_values(
        predictions_df.withColumnRenamed("spared", "text"),
        encode_units,
        fragments.select("unit", "seen", "bits"),
    )
    costs_df = compute_prediction_costs(
        avoided_costs_df, fit_outcome_costs(count_prediction_states(predictions_df))
    )
    saved_bits = F.max(col("bits") - col("guess_bits")).alias("saved_bits")
    return materialize(
        costs_df.groupBy("row_key").agg(
            saved_bits, F.max("n_guessed").alias("n_guessed")
        ),
        "savings",
    )


def _extract_events(fragments: pa.Array) -> EncodedUnits:
    events, offsets = byte_events(fragments)
    codes, uniques = pd.factorize(events)
    return EncodedUnits(uniques, Ragged(codes, offsets))


def _compute_fragment_costs(rows: DataFrame, passes: int) -> DataFrame:
    """Return each fragment with its cost in ``bits`` and, if it contains a word, the ``word_count``."""
    fragments = count_units(rows, cut_fragments, "binary").withColumnRenamed(
        "unit", "text"
    )
    event_costs_df = _compute_event_costs(
        count_units(fragments, _extract_events, "bigint"), passes
    )
    annotated_df = fragments.withColumns(
        {"unit": xxhash64("text"), **describe_fragment(col("text"))}
    )
    word_window = Window.partitionBy(coalesce("word", "unit"))
    word_count = when(isnotnull("word"), F.sum("trained").over(word_window))
    costs_df = sum_unit_values(
        annotated_df, _extract_events, event_costs_df
    ).withColumn("word_count", word_count)
    return costs_df.drop("word")


def _compute_event_costs(events_df: DataFrame, passes: int) -> DataFrame:
    """Train the model and materialize each event with its cost in ``bits``."""
    short_counts = _count_short_contexts(events_df)
    n_shards = max(1, math.ceil(events_df.count() / EVENTS_PER_SHARD))
    mixer = Mixer()
    for _ in range(passes):
        mixer.adopt(
            _train_mixer(
                _shard_events(events_df.where(col("trained") > 0), n_shards),
                short_counts,
                mixer,
            )
        )

    def score_shard(shard: pa.Table) -> pa.Table:
        units = shard["unit"].to_numpy()
        counts = shard["trained"].to_numpy()
        evidence = gather_evidence(units, counts, short_counts.value, unseen=False)
        return shard.select(["unit", "seen"]).append_column(
            "bits", pa.array(mixer.bits(evidence))
        )

    costs_df = _shard_events(events_df, n_shards).applyInArrow(
        score_shard, "unit bigint, seen bigint, bits double"
    )
    return materialize(costs_df, "event-prices")


def _shard_events(events_df: DataFrame, n_shards: int) -> GroupedData:
    """Shard the events by context so that each shard has complete counts for its long contexts.

    Events with the same context differ in only three bytes, so no context can be too large for one task.
    """
    context = shiftrightunsigned(shiftleft("unit", 8), 64 - 8 * min(LONG_ORDERS))
    return events_df.withColumn("shard", pmod(xxhash64(context), n_shards)).groupBy(
        "shard"
    )


def _count_short_contexts(events_df: DataFrame) -> Broadcast:
    """Broadcast the counts of 0 and 1 bits that follow each of the ``SHORT_SLOTS`` in the training text."""

    def emit_counter_updates(batches):
        for batch in batches:
            updates = short_counter_updates(
                *(column.to_numpy() for column in batch.columns)
            )
            yield pa.record_batch(list(updates), ["counter", "count"])

    recent_bytes = col("unit").bitwiseAND(-1 << 56 - 8 * max(SHORT_ORDERS))
    counter_ids, counts = (
        events_df.groupBy(recent_bytes.alias("unit"))
        .agg(F.sum("trained").alias("count"))
        .mapInArrow(emit_counter_updates, "counter bigint, count bigint")
        .groupBy("counter")
        .sum("count")
        .toArrow()
        .columns
    )
    count_table = np.zeros(2 * SHORT_SLOTS, np.float32)
    count_table[counter_ids.to_numpy()] = counts.to_numpy()
    return events_df.sparkSession.sparkContext.broadcast(count_table.reshape(-1, 2))


def _train_mixer(
    shards: GroupedData, short_counts: Broadcast, initial_mixer: Mixer
) -> np.ndarray:
    """Train a copy of the mixer on each shard and return the sum of their summary vectors."""

    def train_shard(shard: pa.Table) -> pa.Table:
        events, counts = (
            shard.sort_by("unit")[name].to_numpy() for name in ("unit", "trained")
        )
        mixer = initial_mixer.copy()
        mixer.learn(
            long_contexts(events),
            counts,
            gather_evidence(events, counts, short_counts.value, unseen=True),
        )
        summary = mixer.summary()
        indices = np.flatnonzero(summary)
        return pa.table([indices, summary[indices]], ["place", "value"])

    summaries_df = shards.applyInArrow(train_shard, "place bigint, value double")
    indices, values = summaries_df.groupBy("place").sum("value").toArrow().columns
    merged_summary = np.zeros_like(initial_mixer.summary())
    merged_summary[indices.to_numpy()] = values.to_numpy()
    return merged_summary
