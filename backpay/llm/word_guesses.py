"""Predict whole words from the previous two, before falling back to byte-level coding.

Two predictors are tried in order. The adaptive one predicts the word that last followed the same two words
in the current document. The trained one predicts their most frequent successor in the training text, and
abstains if they have too many. Each prediction is coded as one bit that says whether it was correct, and a
correctly predicted word needs no byte-level coding.

These bits are modeled like those of the bytes. A gated mixer and an adaptive probability map combine the
hashed context's counts, the observed hit rates for such counts and for the last four outcomes, and the
predictor's running hit rate, which is reset for each document.

The context table grows with the corpus and is never collected to the driver. Each tile of documents sends
its words to buckets partitioned by context, and receives a one-byte outcome for each.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from backpay.llm.batches import (
    HASH_MULTIPLIER,
    Ragged,
    add_batch_columns,
    bytes_to_arrow,
    map_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
    texts_to_bytes,
)
from backpay.llm.context_mixing import Evidence, Mixer, trailing_bytes
from backpay.llm.fragments import hash_fragments
from backpay.llm.parcels import (
    BucketShuffle,
    Records,
    TilePartitioner,
    hashes_to_addresses,
)
from backpay.llm.words import hash_strings, join_words, split_words

# A context with more distinct successors than this gets no prediction, which also bounds a tile's shuffle output.
MAX_FOLLOWERS = 8
TILE_BYTES = 3 << 19
_TILES_PER_BUCKET = 4
_CHECK_BITS = 16
_UNRESOLVED = -1
_QUERY_FIELDS = {
    "bucket": np.int32,
    "key": np.uint32,
    "check": np.uint16,
    "count": np.int32,
    "tile": np.int32,
}
_RESPONSE_FIELDS = {"bucket": np.int32, "origin": np.int32, "outcome": np.uint8}

# An outcome is encoded as 2 * state + is_correct. The state is 0 for no prediction and 1 for an adaptive one.
# Other states encode the binned training counts of the predicted word and of the context's other successors.
COUNT_CLASSES = np.array([0, 1, 2, 3, 5, 9, 33])
_OWN = 1
_N_STATES = len(COUNT_CLASSES) ** 2

# A prediction's cost depends on its state, the preceding outcomes, and its predictor's quantized running log odds.
HISTORY = 4
RATE_STEPS = 4
MAX_RATE = 24
RATE_PRIOR = 0.4
PREDICTION_STATE_SHAPE = (_N_STATES, 1 << HISTORY, 2 * MAX_RATE + 1, 2)
_N_PASSES = 6


def predict_words(rows: DataFrame) -> DataFrame:
    """Return each ``row_key``'s prediction ``outcomes`` and the fragments of correctly predicted words (``spared``).

    Predictions for a ``text`` marked as ``trained`` are leave-one-out: they exclude the occurrence being
    predicted. A prediction counts as correct if the words' 16-bit hash checksums match.
    """
    tiles = TilePartitioner(
        rows.select("row_key", "trained", "text"), ["row_key"], TILE_BYTES
    )
    query_shuffle = BucketShuffle(
        math.ceil(tiles.count / _TILES_PER_BUCKET), _QUERY_FIELDS
    )
    response_shuffle = BucketShuffle(tiles.count, _RESPONSE_FIELDS)
    predictor = _WordPredictor(query_shuffle, response_shuffle, MAX_FOLLOWERS)
    queries_df = tiles.grouped().applyInArrow(
        lambda key, texts: predictor.ask(key[0].as_py(), texts), query_shuffle.columns
    )
    grouped_responses = response_shuffle.route(
        query_shuffle.deliver(queries_df, predictor.answer, response_shuffle.columns)
    )
    schema = "row_key string, trained int, outcomes binary, spared array<bigint>"
    return (
        tiles.grouped()
        .cogroup(grouped_responses)
        .applyInArrow(
            lambda texts, responses: predictor.conclude(texts, responses), schema
        )
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Words of up to 16 bytes take two memory reads and no dictionary encoding."""
    data = texts_to_bytes(words)
    sizes = data.sizes
    read_sizes = np.minimum(sizes, 8)
    head, tail = (
        trailing_bytes(data.values, end - 1, read_sizes)
        for end in (data.offsets[:-1] + read_sizes, data.offsets[1:])
    )
    hashes = (
        splitmix64(head)
        ^ (tail.byteswap().view(np.uint64) * HASH_MULTIPLIER + sizes.view(np.uint64))
        * HASH_MULTIPLIER
    )
    long_indices = np.flatnonzero(sizes > 16)
    hashes[long_indices] = hash_strings(words.take(long_indices))
    return hashes


def _sort_and_group(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stably sort non-negative integers and return the sorted values, their original indices and the group offsets.

    When a value and its index fit in 64 bits, sorting them packed together is several times faster than hashing.
    """
    shift = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + shift < 64:
        packed = np.sort(values << shift | np.arange(len(values)))
        sorted_values = packed >> shift
        indices = packed & (1 << shift) - 1
    else:
        indices = np.argsort(values, kind="stable")
        sorted_values = values[indices]
    return sorted_values, indices, run_offsets(sorted_values)


class _Tile:
    """A tile's words, their contexts, and the deduplicated queries it sends to the context buckets."""

    def __init__(self, rows: pa.Table, n_buckets: int, max_successors: int):
        self.rows = rows.sort_by("row_key")
        self.words = split_words(self.rows["text"].combine_chunks())
        hashes = hash_words(self.words.values)
        positions = concat_ranges(0, self.words.sizes)
        contexts = splitmix64(
            np.roll(hashes, 1) * (positions > 0) * HASH_MULTIPLIER
            + np.roll(hashes, 2) * (positions > 1)
        )
        addresses, self._by_context, self._contexts = _sort_and_group(
            hashes_to_addresses(contexts, n_buckets)
        )
        # A prediction includes the word's terminator, so a text's last word differs from the same word elsewhere.
        self._tokens, self._places, last_indices = (
            hashes,
            positions,
            self.words.offsets[1:][self.words.sizes > 0] - 1,
        )
        self._tokens[last_indices] = splitmix64(hashes[last_indices])

        trained = np.repeat(self.rows["trained"].to_numpy(), self.words.sizes)
        successors = (
            (self._tokens >> np.uint64(64 - _CHECK_BITS)).astype(np.int32) << 1
            | trained
        )[self._by_context]
        entries, order, entry_offsets = _sort_and_group(
            Ragged(addresses, self._contexts).owners << _CHECK_BITS + 1 | successors
        )
        self._by_entry = self._by_context[order]
        self._occurrences = np.diff(entry_offsets)
        entries = entries[entry_offsets[:-1]]
        context_ids = entries >> _CHECK_BITS + 1
        exceeds_limit = (np.bincount(context_ids, entries & 1) > max_successors)[
            context_ids
        ]
        self._asked = np.flatnonzero(
            ~exceeds_limit | (np.diff(context_ids, prepend=-1) > 0)
        )
        query_addresses = addresses[entry_offsets[self._asked]]
        self.questions = {
            "bucket": query_addresses >> 32,
            "key": query_addresses.astype(np.uint32),
            "check": (entries[self._asked] >> 1).astype(np.uint16),
            "count": np.where(
                exceeds_limit, _UNRESOLVED, self._occurrences * (entries & 1)
            )[self._asked],
        }

    def trained_outcomes(self, responses: np.ndarray) -> np.ndarray:
        """Return the trained predictor's outcome for each word, taken from the response to its query."""
        entry_outcomes = np.zeros(len(self._occurrences), np.uint8)
        outcomes = np.empty(len(self._tokens), np.uint8)
        entry_outcomes[self._asked] = responses
        outcomes[self._by_entry] = np.repeat(entry_outcomes, self._occurrences)
        return outcomes

    def own_outcomes(self) -> np.ndarray:
        """Return the outcome of predicting each word as its context's most recent successor in the same text."""
        repeat_indices = np.delete(np.arange(len(self._tokens)), self._contexts[:-1])
        previous = self._by_context[repeat_indices - 1]
        current = self._by_context[repeat_indices]
        in_same_text = current - previous <= self._places[current]
        outcomes = np.zeros(len(self._tokens), np.uint8)
        outcomes[current] = in_same_text * (
            2 * _OWN + (self._tokens[previous] == self._tokens[current])
        )
        return outcomes

    def fragments_of(self, mask: np.ndarray) -> Ragged:
        """Return the fragments of the selected words. These depend only on each word and its immediate neighbors."""
        dilated_mask = mask | np.roll(mask, 1) | np.roll(mask, -1)
        excerpts = self.words.where(dilated_mask)
        distinct, fragment_ids = hash_fragments(join_words(excerpts))
        # A text without words is tokenized as one empty word.
        is_selected = np.insert(
            mask[dilated_mask], excerpts.offsets[:-1][excerpts.sizes == 0], False
        )
        return fragment_ids.where(np.repeat(is_selected, 2)).look_up(distinct)


@dataclass(frozen=True)
class _WordPredictor:
    """The word prediction steps that run on the executors."""

    there: BucketShuffle
    back: BucketShuffle
    max_followers: int

    def ask(self, number: int, rows: pa.Table) -> pa.Table:
        queries = _Tile(rows, self.there.n_buckets, self.max_followers).questions
        return self.there.send(
            queries | {"tile": np.full(len(queries["key"]), number)}, number
        )

    def answer(self, bucket: int, queries: Records) -> pa.Table:
        _, by_context, context_offsets = _sort_and_group(
            queries["key"].astype(np.int64)
        )
        counts = queries["count"][by_context]
        context_ids = Ragged(by_context, context_offsets).owners
        is_eligible = (np.bincount(context_ids, np.maximum(counts, 1)) > 1) & (
            np.bincount(context_ids, counts == _UNRESOLVED) == 0
        )
        eligible = np.flatnonzero(is_eligible[context_ids])
        outcomes = np.zeros(len(context_ids), np.uint8)
        outcomes[by_context[eligible]] = self._judge(
            context_ids[eligible],
            queries["check"][by_context[eligible]],
            counts[eligible],
        )
        order = np.argsort(
            queries["tile"].astype(np.min_scalar_type(self.back.n_buckets)),
            kind="stable",
        )
        responses = {"bucket": queries["tile"][order], "outcome": outcomes[order]}
        return self.back.send(
            responses | {"origin": np.full(len(order), bucket)}, bucket
        )

    def _judge(
        self, context_ids: np.ndarray, checks: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute the outcome of each query. Successors are ranked by count, with ties broken by checksum."""
        successors, successor_ids = np.unique(
            context_ids << _CHECK_BITS | checks, return_inverse=True
        )
        successor_counts = np.bincount(successor_ids, counts).astype(np.int64)
        scores = Ragged(
            successor_counts << _CHECK_BITS | successors % (1 << _CHECK_BITS),
            run_offsets(successors >> _CHECK_BITS),
        )

        def reduce_by_context(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.repeat(ufunc.reduceat(values, scores.offsets[:-1]), scores.sizes)

        best_score = reduce_by_context(np.maximum, scores.values)
        is_best = scores.values == best_score
        best_other_score = np.where(
            is_best, reduce_by_context(np.maximum, scores.values * ~is_best), best_score
        )[successor_ids]
        held_out = (counts > 0).astype(np.int64)
        query_score = scores.values[successor_ids] - (held_out << _CHECK_BITS)
        predicted_count = np.maximum(query_score, best_other_score) >> _CHECK_BITS
        other_count = (
            reduce_by_context(np.add, successor_counts)[successor_ids]
            - held_out
            - predicted_count
        )
        has_prediction = (predicted_count > 0) & (
            reduce_by_context(np.add, np.sign(successor_counts)) <= self.max_followers
        )[successor_ids]
        predicted_bin, other_bin = (
            np.searchsorted(COUNT_CLASSES, n, "right") - 1
            for n in (predicted_count, other_count)
        )
        return has_prediction * (
            2 * (predicted_bin * len(COUNT_CLASSES) + other_bin)
            + (query_score > best_other_score)
        )

    def conclude(self, rows: pa.Table, packed_responses: pa.Table) -> pa.Table:
        tile = _Tile(rows, self.there.n_buckets, self.max_followers)
        responses = self.back.unwrap(packed_responses)
        adaptive = tile.own_outcomes()
        query_order = np.argsort(responses["origin"], kind="stable")
        trained = tile.trained_outcomes(responses["outcome"][query_order]) * (
            adaptive & 1 == 0
        )
        interleaved = np.column_stack([adaptive, trained]).ravel()
        outcomes = bytes_to_arrow(
            Ragged(interleaved, 2 * tile.words.offsets).where(interleaved > 0),
            pa.large_binary(),
        )
        predicted_fragments = tile.fragments_of((adaptive | trained) & 1 > 0)
        columns = [
            tile.rows["row_key"],
            tile.rows["trained"],
            outcomes.cast(pa.binary()),
            predicted_fragments.to_arrow(),
        ]
        return pa.table(columns, ["row_key", "trained", "outcomes", "spared"])


def encode_prediction_states(outcomes: pa.Array) -> Ragged:
    """Encode each prediction of each text as a flat index into an array of shape ``PREDICTION_STATE_SHAPE``."""
    outcome_bytes = texts_to_bytes(outcomes)
    state = (outcome_bytes.values >> 1).astype(np.int64)
    correct = (outcome_bytes.values & 1).astype(np.int64)
    positions = concat_ranges(0, outcome_bytes.sizes)
    history = sum(
        (np.roll(correct, lag) * (positions >= lag)) << lag - 1
        for lag in range(1, HISTORY + 1)
    )

    def count_preceding(flags: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(flags) - flags
        return prefix_sums - prefix_sums[np.arange(len(positions)) - positions]

    is_adaptive = state == _OWN
    hits, misses = (
        np.where(
            is_adaptive,
            count_preceding(n * is_adaptive),
            count_preceding(n * ~is_adaptive),
        )
        for n in (correct, 1 - correct)
    )
    rate = np.rint(
        RATE_STEPS * np.log((hits + RATE_PRIOR) / (misses + RATE_PRIOR))
    ).clip(-MAX_RATE, MAX_RATE)
    cells = np.ravel_multi_index(
        (state, history, rate.astype(np.int64) + MAX_RATE, correct),
        PREDICTION_STATE_SHAPE,
    )
    return Ragged(cells, outcome_bytes.offsets)


def count_prediction_states(predictions_df: DataFrame) -> np.ndarray:
    """Count each prediction state in the ``trained`` rows, as an array of shape ``PREDICTION_STATE_SHAPE``."""

    def count_partition(batches):
        counts = np.zeros(math.prod(PREDICTION_STATE_SHAPE), np.int64)
        for batch in batches:
            counts += np.bincount(
                encode_prediction_states(batch["outcomes"]).values,
                minlength=len(counts),
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["cell", "n"]
        )

    training_df = predictions_df.where(col("trained") > 0).select("outcomes")
    partial_df = map_slices(
        training_df, "outcomes", count_partition, "cell bigint, n bigint"
    )
    cells, totals = partial_df.groupBy("cell").agg(F.sum("n")).toArrow().columns
    counts = np.zeros(math.prod(PREDICTION_STATE_SHAPE))
    counts[cells.to_numpy()] = totals.to_numpy()
    return counts.reshape(PREDICTION_STATE_SHAPE)


def compute_prediction_costs(predictions_df: DataFrame, costs: np.ndarray) -> DataFrame:
    """Replace ``outcomes`` with their total cost (``guess_bits``) and the correct prediction count (``n_guessed``)."""

    def sum_costs(outcomes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cells = encode_prediction_states(outcomes)
        return (
            cells.look_up(costs).sums(),
            Ragged(cells.values & 1, cells.offsets).sums(),
        )

    return add_batch_columns(
        predictions_df,
        col("outcomes"),
        lambda: sum_costs,
        "guess_bits double, n_guessed bigint",
        ["outcomes"],
    )


def fit_outcome_costs(counts: np.ndarray) -> np.ndarray:
    """Fit the cost in bits of each outcome in each prediction state from the observed ``counts``."""
    state, history, rate, correct = np.indices(PREDICTION_STATE_SHAPE).reshape(
        len(PREDICTION_STATE_SHAPE), -1, 1
    )
    is_adaptive = (state == _OWN).astype(np.int64)

    def empirical_log_odds(context: np.ndarray) -> np.ndarray:
        smoothed_counts = (
            np.bincount((2 * context + correct).ravel(), counts.ravel()).reshape(-1, 2)
            + RATE_PRIOR
        )
        return np.log(smoothed_counts[:, 1] / smoothed_counts[:, 0])[context]

    predicted_count, other_count = (
        COUNT_CLASSES[np.array(np.divmod(state, len(COUNT_CLASSES)))] + RATE_PRIOR
    )
    document_log_odds = (rate - MAX_RATE) / RATE_STEPS
    features = [
        np.log(predicted_count / other_count),
        empirical_log_odds(state),
        empirical_log_odds(2 * history + is_adaptive),
        document_log_odds,
    ]
    gates = 2 * np.bitwise_count(history).astype(np.int64) + is_adaptive
    evidence = Evidence(
        np.array([*features, np.ones(state.shape)]), gates, state, correct
    )

    mixer = Mixer(gates.max() + 1, len(evidence.inputs))
    observed_cells = np.flatnonzero(counts)
    for _ in range(_N_PASSES if len(observed_cells) else 0):
        mixer = mixer.copy()
        mixer.learn(
            observed_cells >> 1,
            counts.ravel()[observed_cells],
            evidence.take(observed_cells),
        )
    return mixer.bits(evidence).reshape(PREDICTION_STATE_SHAPE)
