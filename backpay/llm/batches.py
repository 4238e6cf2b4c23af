"""NumPy helpers for processing Arrow batches in slices small enough to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from backpay.sources.tables import named

SLICE_SIZE = 1 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# 2**64 divided by the golden ratio. Its multiples are evenly distributed (Fibonacci hashing).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, number: int) -> np.ndarray | pa.Array:
        """Return the values of the row at index ``number``."""
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def where(self, keep: np.ndarray) -> "Ragged":
        """Filter the values by the boolean mask ``keep``, preserving all rows."""
        indices = np.flatnonzero(keep)
        return Ragged(self.values.take(indices), np.searchsorted(indices, self.offsets))

    def look_up(self, table: np.ndarray) -> "Ragged":
        """Replace each value with ``table[value]``, preserving all rows."""
        return Ragged(table.take(self.values), self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to 0."""
        totals = np.zeros(
            (len(self.offsets) - 1, *self.values.shape[1:]), self.values.dtype
        )
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def texts_to_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each string. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow(data: Ragged, kind: pa.DataType = pa.large_string()) -> pa.Array:
    """Convert rows of bytes to an Arrow array without copying."""
    buffers = [None, pa.py_buffer(data.offsets), pa.py_buffer(data.values)]
    return pa.Array.from_buffers(kind, len(data.offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, about every ``SLICE_SIZE`` bytes or elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        boundaries = run_offsets(
            sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
            // SLICE_SIZE
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame, column: int | str, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first splitting each task's batches with ``slice_batches``.

    By default Spark sends batches of up to 64 MB, and each task holds several off-heap copies of
    them. This sets a lower limit on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    return df.mapInArrow(lambda batches: func(slice_batches(batches, column)), schema)


def add_batch_columns(
    df: DataFrame,
    source: Column,
    make_transform: Callable[[], Callable[[pa.Array], Sequence]],
    columns: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed from ``source`` one slice at a time, without a shuffle.

    ``make_transform`` is called once per task. It returns a function that maps a slice of ``source``
    to one array per field in the DDL string ``columns``. The new columns replace input columns with
    the same names. Input columns listed in ``drop`` are omitted.
    """
    added_schema = StructType.fromDDL(columns)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_fields = [
        field
        for field in df.schema
        if field.name.lower() not in (*added_schema.names, *drop)
    ]
    schema = StructType(passthrough_fields + added_schema.fields)

    def append_columns(batches):
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(transform(batch.column(0)), arrow_types)
            ]
            yield pa.record_batch(batch.columns[1:] + results, schema.names)

    input_cols = [source, *(named(field.name) for field in passthrough_fields)]
    aliased_df = df.select(
        *(column.alias(f"c{index}") for index, column in enumerate(input_cols))
    )
    return map_slices(aliased_df, 0, append_columns, schema)
