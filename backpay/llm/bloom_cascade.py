"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives among
the other keys in the universe, the third encodes the second level's false positives among the members,
and so on until a level has no false positives. See Larisch et al., "CRLite" (IEEE S&P 2017).
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from backpay.errors import SettingsError
from backpay.sources.storage import materialize

_WORD_BITS = 64
_LATER_ERROR_RATE = 1 / 16


class CascadeTooLargeError(SettingsError):
    """Raised when the filters, which are sent to every task, would exceed the size limit."""


@dataclass(frozen=True)
class _Geometry:
    """The size and hash functions that map keys to bit positions for one level."""

    level: int
    n_words: int
    n_hashes: int

    @classmethod
    def fitting(cls, level: int, n_keys: int, error_rate: float) -> "_Geometry":
        n_hashes = max(1, math.ceil(-math.log2(error_rate)))
        return cls(
            level, math.ceil(n_keys * n_hashes / math.log(2) / _WORD_BITS), n_hashes
        )

    def draws(self) -> Column:
        return sequence(lit(1), lit(self.n_hashes))

    def word(self, key: Column, seed: Column) -> Column:
        return pmod(xxhash64(lit(self.level), seed, key), self.n_words).cast("int")

    def bit(self, key: Column, seed: Column) -> Column:
        return pmod(xxhash64(lit(self.level), -seed, key), _WORD_BITS).cast("int")


class BloomFilter:
    """A single cascade level. Its bit array is built by an aggregation and embedded in the plan as a literal."""

    def __init__(self, keys: DataFrame, geometry: _Geometry):
        key, seed = col("key"), col("draw")
        mask = call_function("shiftleft", lit(1).cast("long"), geometry.bit(key, seed))
        exploded_df = keys.withColumn("draw", explode(geometry.draws()))
        words_by_index = dict(
            exploded_df.groupBy(geometry.word(key, seed)).agg(bit_or(mask)).collect()
        )
        words = ",".join(
            str(words_by_index.get(index, 0)) for index in range(geometry.n_words)
        )
        self._words = split(lit(words), ",").cast("array<bigint>")
        self._geometry = geometry

    @classmethod
    def within(
        cls, keys: DataFrame, n_keys: int, error_rate: float, max_bytes: int
    ) -> "BloomFilter":
        """Build a standalone filter capped at ``max_bytes``, accepting a higher false positive rate if needed."""
        geometry = _Geometry.fitting(-1, n_keys, error_rate)
        return cls(
            keys,
            replace(
                geometry,
                n_words=max(1, min(geometry.n_words, max_bytes * 8 // _WORD_BITS)),
            ),
        )

    def might_contain(self, key: Column) -> Column:
        """Check whether the key may be in the filter. False positives are possible; false negatives are not."""

        def is_bit_set(seed: Column) -> Column:
            word = get(self._words, self._geometry.word(key, seed))
            return bit_get(word, self._geometry.bit(key, seed)) == 1

        return forall(self._geometry.draws(), is_bit_set)


class BloomCascade:
    """An exact membership test that separates the keys in ``members_df`` from the rest of ``universe_df``.

    Both DataFrames must have a ``key`` column. Duplicates count once and nulls are ignored. The
    result may be wrong for a key that is in neither DataFrame.

    By default the first level admits about as many false positives as there are members, so the
    cascade grows with the member count and only logarithmically with the universe. A cascade that
    would exceed ``max_bytes`` raises ``CascadeTooLargeError`` before it is collected to the driver.
    """

    def __init__(
        self,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = 16 << 20,
        first_error_rate: float | None = None,
    ):
        encoded_df = materialize(
            members_df.select("key").dropna().distinct(), "listed-keys"
        )
        probe_df = universe_df.select("key").dropna()
        n_keys, total_bytes = encoded_df.count(), 0
        error_rate = first_error_rate or min(
            _LATER_ERROR_RATE, n_keys / max(1, probe_df.count())
        )
        self.levels: list[BloomFilter] = []
        while n_keys:
            geometry = _Geometry.fitting(len(self.levels), n_keys, error_rate)
            total_bytes += geometry.n_words * _WORD_BITS // 8
            if total_bytes > max_bytes:
                raise CascadeTooLargeError(
                    f"the filter cascade needs more than {max_bytes} bytes"
                )
            self.levels.append(BloomFilter(encoded_df, geometry))
            positives_df = probe_df.where(
                self.levels[-1].might_contain(col("key"))
            ).distinct()
            false_positives_df = materialize(
                positives_df.join(encoded_df, "key", "left_anti"), "false-positives"
            )
            encoded_df, probe_df = false_positives_df, encoded_df
            n_keys = encoded_df.count()
            error_rate = _LATER_ERROR_RATE

    def contains(self, key: Column) -> Column:
        """Check whether the key is a member, i.e. passes an odd number of levels. Return false for null."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member
