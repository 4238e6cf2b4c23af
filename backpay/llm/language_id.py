"""Document language identification using a small byte-level recurrent network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from backpay.llm import gru
from backpay.llm.batches import (
    Ragged,
    add_batch_columns,
    sizes_to_offsets,
    concat_ranges,
    texts_to_bytes,
)
from backpay.llm.novelty import Familiarity
from backpay.operators.joins import LookupTable

UNDETERMINED = "und"
_WINDOW_BATCH_SIZE = 1_024
_MAX_BATCH_PROBABILITIES = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: sorted language labels, weights, window size in bytes, and novelty detector."""

    languages: tuple[str, ...]
    weights: gru.Weights | None
    window: int
    familiarity: Familiarity | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) matrix of probabilities averaged over all bytes; 0 for empty texts."""
        text_bytes = texts_to_bytes(texts)
        n_windows = -(-text_bytes.sizes // self.window)
        starts = (
            np.repeat(text_bytes.offsets[:-1], n_windows)
            + concat_ranges(0, n_windows) * self.window
        )
        ends = np.repeat(text_bytes.offsets[1:], n_windows)
        prob_sums = np.empty((len(starts), len(self.languages)))
        batch_size = min(
            _WINDOW_BATCH_SIZE,
            1 + _MAX_BATCH_PROBABILITIES // (self.window * len(self.languages)),
        )
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _extract_windows(
                text_bytes.values, starts[batch], ends[batch], self.window
            )
            prob_sums[batch] = (
                gru.predict_position_probs(self.weights, windows).sum(axis=0).T
            )
        return (
            Ragged(prob_sums, sizes_to_offsets(n_windows)).sums()
            / np.maximum(text_bytes.sizes, 1)[:, None]
        )


def fit_language_model(
    labeled_df: DataFrame,
    max_windows: int = 8_192,
    window: int = 96,
    hidden_size: int = 12,
    steps: int = 200,
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    The network is trained on at most ``max_windows`` windows of ``window`` bytes, one per text and
    roughly balanced across languages. Sampling is based on text hashes, so the model does not depend
    on partitioning and duplicate texts count once. Rows with a null language or no letters are
    dropped; if none remain, the model has no languages. Increase ``hidden_size`` and ``steps`` for
    more than a handful of languages.
    """
    labeled_df = labeled_df.select("text", "lang").dropna(subset="lang")
    lang_counts = LookupTable(
        labeled_df.groupBy("lang").agg(count("*").alias("texts")), ["lang"]
    )
    # Approximate rank of the text in a random ordering of the texts in its language.
    sample_rank = pmod(xxhash64("text"), 2**40) / 2**40 * col("texts")
    window_start = pmod(
        F.hash("text"), greatest(octet_length("text") - window + 1, lit(1))
    )
    window_bytes = substring(col("text").cast("binary"), window_start + 1, window)
    sample = (
        lang_counts.attach_to(labeled_df)
        .where((sample_rank < max_windows) & _has_letter())
        .select(sample_rank.alias("place"), "lang", window_bytes.alias("bytes"))
        .distinct()
        .orderBy("place", "lang", "bytes")
        .limit(max_windows)
        .collect()
    )
    if not sample:
        return LanguageModel((), None, window)
    languages = sorted({row.lang for row in sample})
    data = texts_to_bytes(pa.array([row.bytes for row in sample], pa.binary()))
    windows = _extract_windows(data.values, data.offsets[:-1], data.offsets[1:], window)
    labels = np.array([languages.index(row.lang) for row in sample])
    return LanguageModel(
        tuple(languages),
        gru.train(windows, labels, hidden_size, steps),
        window,
        Familiarity.of(data),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language of each ``text`` as ``lang_pred``, and its probability as ``score``.

    The full text is processed in windows. Per-byte language probabilities are averaged over the
    document, so a text that is half French and half German scores about 0.5. Ties go to the language
    that sorts first. A text that is null or has no letters gets ``und`` and 0, as does every text if
    the model has no languages. Each row's prediction depends only on its own text.

    The network can only predict its training languages and is often overconfident on others. To detect
    this, ``novelty`` gives the fraction of the text's letter trigrams unseen in training, and ``is_foreign``
    flags values far above those of held-out training text. The four output columns overwrite existing
    columns of the same name. Empty input produces empty output.
    """

    def predict(texts: pa.Array) -> tuple:
        if not model.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
                [False] * len(texts),
            )
        probabilities = model.probabilities(texts)
        scores = probabilities.max(axis=1).clip(0, 1)
        label_indices = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        predicted = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
        return predicted, scores, *model.familiarity.judge(texts_to_bytes(texts))

    valid_text = when(_has_letter(), col("text"))
    output_schema = "lang_pred string, score double, novelty double, is_foreign boolean"
    return add_batch_columns(docs, valid_text, lambda: predict, output_schema)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> np.ndarray:
    """Return one column of ``window`` bytes per start offset, padded from the matching end offset onward."""
    positions = starts + np.arange(window)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PAD)
    )
