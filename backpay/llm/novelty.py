"""Novelty detection for text in unknown languages, which a classifier would mislabel as a known language."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from backpay.llm.batches import Ragged

# Byte lookup table: lowercases ASCII letters, keeps non-ASCII bytes, and maps everything else to 0.
_LETTERS = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else 0 for b in range(256)).lower(), np.uint8
)
# The baseline is the _USUAL_SHARE quantile of novelty among held-out samples. The threshold adds a margin
# of _LEEWAY times the distance from that baseline to 1, where every trigram is unseen.
_USUAL_SHARE, _LEEWAY = 0.9, 0.25


def letter_trigrams(texts: Ragged) -> Ragged:
    """Pack each letter byte and its two neighbors into an integer. Non-letter or missing neighbors are 0."""
    center = _LETTERS.take(texts.values)
    left = np.roll(center, 1)
    right = np.roll(center, -1)
    non_empty = texts.sizes > 0
    left[texts.offsets[:-1][non_empty]] = right[texts.offsets[1:][non_empty] - 1] = 0
    packed = left.astype(np.int32) << 16 | center.astype(np.int32) << 8 | right
    return Ragged(packed, texts.offsets).where(center > 0)


@dataclass(frozen=True)
class Familiarity:
    """A novelty detector: the training ``trigrams``, and the unseen fraction above which a text is foreign."""

    trigrams: np.ndarray
    limit: float

    @classmethod
    def of(cls, samples: Ragged) -> "Familiarity":
        """Fit on text samples, calibrating the threshold by leave-one-out validation."""
        trigrams = letter_trigrams(samples)
        vocabulary, doc_freqs = np.unique(
            np.unique(trigrams.owners << 24 | trigrams.values) & 0xFFFFFF,
            return_counts=True,
        )
        n_novel = trigrams.where(
            doc_freqs[np.searchsorted(vocabulary, trigrams.values)] == 1
        ).sizes
        baseline = np.quantile(n_novel / np.maximum(trigrams.sizes, 1), _USUAL_SHARE)
        return cls(
            vocabulary.astype(np.int32), float(baseline + _LEEWAY * (1 - baseline))
        )

    @cached_property
    def _is_novel(self) -> np.ndarray:
        table = np.ones(1 << 24, bool)
        table[self.trigrams] = False
        return table

    def judge(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of unseen trigrams, and whether it exceeds ``limit`` by two standard errors."""
        trigrams = letter_trigrams(texts)
        n_novel = trigrams.where(self._is_novel.take(trigrams.values)).sizes
        # Each letter appears in three trigrams, so the variance is three times that of independent samples.
        error_margin = np.sqrt(3 * trigrams.sizes)
        return (
            n_novel / np.maximum(trigrams.sizes, 1),
            n_novel > self.limit * trigrams.sizes + error_margin,
        )
