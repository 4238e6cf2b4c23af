"""Tests for document scoring with a context-mixing language model."""

import math
import random
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from backpay.llm import lm_scoring, parcels, tallies, word_guesses
from backpay.llm.batches import splitmix64
from backpay.llm.context_mixing import (
    SHORT_SLOTS,
    Mixer,
    byte_events,
    gather_evidence,
    long_contexts,
    short_counter_updates,
)
from backpay.llm.fragments import cut_fragments
from backpay.llm.lm_scoring import score_documents
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import assert_same_rows, rows

WORDS = "the a wage claim was paid late by employer office never under review since winter".split()


def random_sentences(n_texts: int, n_words: int = 40) -> list[str]:
    rng = random.Random(n_texts)
    return [" ".join(rng.choices(WORDS, k=n_words)) for _ in range(n_texts)]


def to_single_fragments(texts: list[str | None]) -> pa.Array:
    """Normalize each text and encode it as a single fragment."""
    fragments = [
        b"   " + b" ".join((text or "").encode().lower().split()) + b"\n"
        for text in texts
    ]
    return pa.array(fragments, pa.binary())


def count_events(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    events, counts = np.unique(
        byte_events(to_single_fragments(texts)).values, return_counts=True
    )
    counter_indices, increments = short_counter_updates(events, counts)
    return (
        events,
        counts,
        np.bincount(counter_indices, increments, 2 * SHORT_SLOTS)
        .astype(np.float32)
        .reshape(-1, 2),
    )


def test_event_context_covers_current_word_and_three_bytes_without_crossing_texts():
    events = byte_events(to_single_fragments(["Before", " To\t\nWONDERFUL ", None]))
    event_bytes = [event.tobytes().lstrip(b"\0") for event in events.row(1)]
    assert event_bytes[:6] == [b"   t", b"  to", b" to ", b"to w", b"o wo", b" won"]
    assert event_bytes[-4:] == [b" wonderf", b"wonderfu", b"onderful", b"nderful\n"]
    assert events.sizes.tolist() == [7, 13, 1]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaBé\0 \n", max_size=30), max_size=5))
def test_splitting_into_fragments_preserves_events(texts):
    fragments, fragment_ids = cut_fragments(pa.array(texts, pa.string()))
    fragment_events = byte_events(fragments)
    text_events = byte_events(to_single_fragments(texts))
    assert len(fragments.unique()) == len(fragments)
    for i in range(len(texts)):
        assert [
            event
            for fragment_id in fragment_ids.row(i)
            for event in fragment_events.row(fragment_id)
        ] == list(text_events.row(i))


def test_next_byte_probabilities_sum_to_one():
    events, counts, short_counts = count_events(random_sentences(30))
    mixer = Mixer()
    mixer.learn(
        long_contexts(events),
        counts,
        gather_evidence(events, counts, short_counts, unseen=True),
    )
    for context in (b"\0\0\0 cla", b" employ", b"\0\0\0\0xyz"):
        query_events = np.frombuffer(
            b"".join(context + bytes([byte]) for byte in range(256)), np.int64
        )
        new_events = np.setdiff1d(query_events, events)
        all_events = np.concatenate([events, new_events])
        bits = mixer.bits(
            gather_evidence(
                all_events,
                np.pad(counts, (0, len(new_events))),
                short_counts,
                unseen=False,
            )
        )
        assert np.exp2(-bits[np.isin(all_events, query_events)]).sum() == pytest.approx(
            1
        )


def test_training_reduces_code_length_before_and_after_merging():
    events, counts, short_counts = count_events(random_sentences(200))
    evidence = gather_evidence(events, counts, short_counts, unseen=True)
    trained_mixer, merged_mixer = Mixer(), Mixer()
    trained_mixer.learn(long_contexts(events), counts, evidence)
    merged_mixer.adopt(2 * trained_mixer.summary())
    initial_bits, trained_bits, merged_bits = (
        mixer.bits(evidence) @ counts
        for mixer in (Mixer(), trained_mixer, merged_mixer)
    )
    # Lower bound for any model that sees one word at a time: the entropy of the words and end-of-text markers.
    lower_bound = 200 * (
        40 * math.log2(len(WORDS)) + math.log2(40) + 39 * math.log2(40 / 39)
    )
    assert (
        lower_bound
        < max(trained_bits, merged_bits)
        < lower_bound + (initial_bits - lower_bound) / 3
    )


def test_score_approximates_true_entropy_and_separates_junk_from_prose(spark):
    texts = [
        *random_sentences(300),
        *random_sentences(1, 200_000),
        "zq$x kk9# vv~p",
        "zq$x kk9# vv~p " * 10,
    ]
    scored_df = score_documents(documents(spark, texts), col("doc_id") < 300)
    long_text, junk, repeated_junk = (
        scored_df.where("held_out").orderBy("doc_id").collect()
    )
    entropy = 200_000 * math.log10(len(WORDS))
    assert entropy < -long_text.score < 1.1 * entropy
    assert long_text.n_bytes == len(texts[300]) + 1
    assert junk.bits_per_byte > 5 * long_text.bits_per_byte
    assert junk.bits_per_byte > repeated_junk.bits_per_byte > long_text.bits_per_byte


def test_edge_case_rows_match_reference_unigram_model_regardless_of_partitioning(
    spark, monkeypatch
):
    texts = [
        (1, "A a\tb"),
        (1, "A a\tb"),
        (2, "É é a"),
        (3, None),
        (4, ""),
        (10, "a new"),
        (None, "b\xa0b b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "training", "unit", "score", "row_no"
    )
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in texts]
    counts = Counter(token for text in tokens[:5] for token in text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            i >= 5,
            len(text),
            sum(token in counts for token in text),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in text),)
        for i, ((doc_id, _), text) in enumerate(zip(texts, tokens))
    ]
    broadcast_rows = rows(score_documents(docs, col("doc_id") < 10))
    assert_same_rows([row[:6] for row in broadcast_rows], expected)
    monkeypatch.setattr(tallies, "BROADCAST_UNITS", 2)
    monkeypatch.setattr(tallies, "_TALLY_BYTES_PER_TASK", 2)
    assert_same_rows(
        rows(score_documents(docs.repartition(3), col("doc_id") < 10)), broadcast_rows
    )


def reference_spelling_bits(
    texts: list[list[bytes]], train_mask: list[bool], mixer: Mixer
) -> list[list[float]]:
    """Return the code length of each word in bits, predicting and mixing one bit at a time."""

    @cache
    def get_slot(order: int, context: bytes, node: int) -> tuple:
        """Return the counter slot for a context. Two- and three-byte contexts are hashed and may collide."""
        key = np.array([int.from_bytes(context[-3:], "little") << 8 | node])
        hash_shift = {2: 45, 3: 43}.get(order)
        return order, (
            int(splitmix64(key)[0]) >> hash_shift if hash_shift else (context, node)
        )

    def iter_bits(words: list[bytes]):
        history = b"   "
        for word_idx, word in enumerate(words or [b""]):
            for offset, byte in enumerate(
                word + (b" " if word_idx + 1 < len(words) else b"\n")
            ):
                context, history = history[-min(max(offset + 1, 3), 7) :], history[
                    -7:
                ] + bytes([byte])
                for shift in range(8, 0, -1):
                    node, bit = (256 + byte) >> shift, byte >> shift - 1 & 1
                    keys = [
                        get_slot(order, context[max(len(context) - order, 0) :], node)
                        for order in (0, 1, 2, 3, 5, 7)
                    ]
                    yield word_idx, keys, (len(context) > 3) + (
                        len(context) > 5
                    ), node, bit

    train_steps = (
        step
        for words, is_train in zip(texts, train_mask)
        if is_train
        for step in iter_bits(words)
    )
    counts = Counter((key, bit) for _, keys, _, _, bit in train_steps for key in keys)
    costs = []
    for words in texts:
        costs.append([0.0] * max(len(words), 1))
        for word_idx, keys, gate, node, bit in iter_bits(words):
            for key in keys[3:]:
                gate = 6 * gate + bisect_right(
                    (1, 2, 4, 16, 64), counts[key, 0] + counts[key, 1]
                )
            inputs = [
                math.log((counts[key, 1] + 0.1) / (counts[key, 0] + 0.1))
                for key in keys
            ]
            mixed_logit = mixer.weights[gate] @ [*inputs, 1]
            calibrated_logit = mixed_logit + np.interp(
                mixed_logit,
                range(-12, 13),
                mixer.corrections[25 * node : 25 * node + 25],
            )
            costs[-1][word_idx] += math.log2(
                1 + math.exp(-calibrated_logit if bit else calibrated_logit)
            )
    return costs


def reference_predictions(
    texts: list[list[bytes]], train_mask: list[bool]
) -> list[list[tuple]]:
    """Return (word index, prediction state) for every next-word prediction in each text."""

    def get_context_word_pairs(words: list[bytes]) -> list[tuple]:
        hashes = word_guesses.hash_words(pa.array(words, pa.binary())).tolist()
        hashes[-1:] = splitmix64(np.array(hashes[-1:], np.uint64)).tolist()
        return [
            (tuple(words[max(n - 2, 0) : n]), token >> 48)
            for n, token in enumerate(hashes)
        ]

    successor_counts = defaultdict(Counter)
    predictions = []
    for context, word in (
        pair
        for words, is_train in zip(texts, train_mask)
        if is_train
        for pair in get_context_word_pairs(words)
    ):
        successor_counts[context][word] += 1
    for words, is_train in zip(texts, train_mask):
        last_successor = {}
        outcome_counts = Counter()
        history = 0
        predictions.append([])
        for word_idx, (context, word) in enumerate(get_context_word_pairs(words)):
            candidates = (
                [(1, last_successor[context])] if context in last_successor else []
            )
            if (
                leave_one_out := successor_counts[context] - Counter({word: is_train})
            ) and len(successor_counts[context]) <= 8:
                n, top_successor = max(
                    (n, successor) for successor, n in leave_one_out.items()
                )
                top_bucket, rest_bucket = (
                    bisect_right((1, 2, 3, 5, 9, 33), count)
                    for count in (n, leave_one_out.total() - n)
                )
                candidates.append((7 * top_bucket + rest_bucket, top_successor))
            last_successor[context] = word
            for state, candidate in candidates:
                hit_log_odds = round(
                    4
                    * math.log(
                        (outcome_counts[state == 1, True] + 0.4)
                        / (outcome_counts[state == 1, False] + 0.4)
                    )
                )
                predictions[-1].append(
                    (
                        word_idx,
                        (
                            state,
                            history,
                            min(max(hit_log_odds, -24), 24) + 24,
                            int(candidate == word),
                        ),
                    )
                )
                outcome_counts[state == 1, candidate == word] += 1
                history = (2 * history + (candidate == word)) % 16
                if candidate == word:
                    break
    return predictions


def test_sharded_scores_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "EVENTS_PER_SHARD", 300)
    monkeypatch.setattr(word_guesses, "TILE_BYTES", 2_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    mixers, original_adopt = [], Mixer.adopt
    monkeypatch.setattr(
        Mixer,
        "adopt",
        lambda mixer, summary: mixers.append(mixer) or original_adopt(mixer, summary),
    )
    texts = [
        *random_sentences(40),
        None,
        "",
        "a",
        "x y z " * 9,
        *random_sentences(40)[:3],
        "the a was É",
    ]
    train_mask = [i % 4 > 0 for i in range(len(texts))]
    scored_rows = rows(
        score_documents(documents(spark, texts), col("doc_id") % 4 > 0),
        "doc_id",
        "score",
        "n_guessed",
    )

    words = [(text or "").encode().lower().split() for text in texts]
    predictions = reference_predictions(words, train_mask)
    counts = np.zeros(word_guesses.PREDICTION_STATE_SHAPE)
    for doc_predictions, is_train in zip(predictions, train_mask):
        for _, state in doc_predictions:
            counts[state] += is_train
    outcome_costs = word_guesses.fit_outcome_costs(counts)
    assert np.exp2(-outcome_costs).sum(axis=-1) == pytest.approx(1)
    for (_, score, n_guessed), doc_predictions, word_costs in zip(
        scored_rows, predictions, reference_spelling_bits(words, train_mask, mixers[-1])
    ):
        hit_indices = {word_idx for word_idx, state in doc_predictions if state[-1]}
        bits = (
            sum(outcome_costs[state] for _, state in doc_predictions)
            + sum(word_costs)
            - sum(word_costs[n] for n in hit_indices)
        )
        assert (score, n_guessed) == (
            pytest.approx(-math.log10(2) * bits, rel=1e-5),
            len(hit_indices),
        )


def test_single_byte_difference_changes_word_checksum():
    for size in range(1, 20):
        words = [
            "a" * size,
            "a" * (size + 1),
            *("a" * n + "b" + "a" * (size - n - 1) for n in range(size)),
        ]
        assert len(set(word_guesses.hash_words(pa.array(words)) >> 48)) == len(words)


def test_score_reflects_word_order_duplicates_and_in_document_repetition(spark):
    rng = random.Random(4)
    train_phrase = "walking north talking south "
    swapped_phrase = "walking south talking north "
    random_texts = [" ".join(random_words(rng, 60)) for _ in range(103)]
    texts = [
        train_phrase * 2,
        swapped_phrase * 2,
        random_texts[3],
        random_texts[0],
        f"{random_texts[1]} {random_texts[1]}",
    ]
    texts += [
        *random_texts[3:],
        *random_texts[10:20],
        f"{random_texts[2]} {random_texts[2]}",
        *[train_phrase * 2] * 20,
    ]
    scores = [
        s
        for _, s in rows(
            score_documents(documents(spark, texts), col("doc_id") > 4),
            "doc_id",
            "score",
        )
    ]
    ordered_cost, swapped_cost, duplicate_cost, unseen_cost, repeated_cost = (
        -score for score in scores[:5]
    )
    assert swapped_cost > ordered_cost + math.log10(1_000)
    assert 4 * duplicate_cost < unseen_cost and repeated_cost < 1.3 * unseen_cost


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    assert rows(
        score_documents(documents(spark, ["ab c"]), lit(False)), "bits_per_byte"
    ) == [(8.0,)]


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, []), lit(True)).collect() == []
