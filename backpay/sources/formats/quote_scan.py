"""Track CSV quote state across the lines of a file split whose initial state is unknown."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A split starts either outside or inside a quoted field.
START_STATES = ("if_outside", "if_inside")

_SCAN_RESULT_FIELDS = {
    "continues": "boolean",
    "goes_on": "boolean",
    "is_one_record": "boolean",
    "n_before": "bigint",
    "n_finished": "bigint",
}
_SCAN_RESULT_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _SCAN_RESULT_FIELDS.items())}>"
_SPLIT_KEY_FIELDS = {"file_key": "bigint", "split_start": "bigint"}
_BLOCK_FIELDS = {
    **_SPLIT_KEY_FIELDS,
    "line_no": "bigint",
    "text": "binary",
    **dict.fromkeys(START_STATES, _SCAN_RESULT_TYPE),
}

BLOCK_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _BLOCK_FIELDS.items())

_QUOTED = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^",][^,]*)?'
_UP_TO_OPEN_QUOTE = f'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}'
# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_OPENS_QUOTE = f"^{_UP_TO_OPEN_QUOTE}$"
_STAYS_IN_QUOTES = f'^{_QUOTED}(?:"{_UNQUOTED},{_UP_TO_OPEN_QUOTE})?$'


def pack_lines(
    batches: Iterable[pa.RecordBatch], block_bytes: int, number_empty_lines: bool
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's lines into blocks, with a scan result for each of the ``START_STATES``.

    Lines must arrive in order. A block exceeds ``block_bytes`` by at most its last line. A scan result has:

    - ``is_one_record``: the block is all or part of a single record. Otherwise each line is a record.
    - ``continues``: the block starts in the middle of a record.
    - ``goes_on``: the block ends in the middle of a record.
    - ``n_before``, ``n_finished``: the number of records completed in the split before the block and by its end.
    """
    split_key = None
    for chunk in (chunk for batch in batches for chunk in _slice_by_split(batch)):
        if split_key != (split_key := (chunk["file_key"][0], chunk["split_start"][0])):
            in_quotes = np.array([[False], [True]])
            record_offset = np.zeros((2, 1), np.int64)
            line_offset = 0
        lines = chunk["line"]
        sizes = np.asarray(pc.binary_length(lines), np.int64)
        ends_inside = _ends_inside_quotes(lines, in_quotes)
        starts_inside = np.hstack([in_quotes, ends_inside[:, :-1]])
        is_counted = number_empty_lines | (
            sizes > np.asarray(pc.ends_with(lines, "\r"))
        )
        n_finished = record_offset + np.cumsum(is_counted & ~ends_inside, axis=1)
        n_before = np.hstack([record_offset, n_finished[:, :-1]])

        is_multiline = starts_inside | ends_inside
        byte_offsets = np.cumsum(sizes + 1) - sizes - 1
        boundaries = _find_run_offsets(
            *np.where(is_multiline, n_before, -1), byte_offsets // block_bytes
        )
        starts, ends = boundaries[:-1], boundaries[1:] - 1
        texts = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, lines), pa.scalar(b"\n", lines.type)
        )
        scan_fields = (
            starts_inside[:, starts],
            ends_inside[:, ends],
            is_multiline[:, starts],
            n_before[:, starts],
            n_finished[:, ends],
        )
        scan_results = (
            pa.StructArray.from_arrays(arrays, list(_SCAN_RESULT_FIELDS))
            for arrays in zip(*scan_fields)
        )
        columns = [
            *(chunk[name].take(starts) for name in _SPLIT_KEY_FIELDS),
            line_offset + starts,
            texts,
            *scan_results,
        ]
        yield pa.record_batch(columns, list(_BLOCK_FIELDS))
        in_quotes = ends_inside[:, -1:]
        record_offset = n_finished[:, -1:]
        line_offset = line_offset + len(chunk)


def _ends_inside_quotes(lines: pa.Array, starts_inside: np.ndarray) -> np.ndarray:
    """For each starting state, which lines end inside quotes. A line settles the state, keeps it or flips it."""
    opens_quote = np.zeros(len(lines), bool)
    stays_open = np.ones(len(lines), bool)
    has_quotes = np.asarray(pc.match_substring(lines, '"'))
    lines_with_quotes = lines.filter(has_quotes)
    opens_quote[has_quotes] = np.asarray(
        pc.match_substring_regex(lines_with_quotes, _OPENS_QUOTE)
    )
    stays_open[has_quotes] = np.asarray(
        pc.match_substring_regex(lines_with_quotes, _STAYS_IN_QUOTES)
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset >= 0, (opens_quote ^ toggle_parity)[last_reset], starts_inside
        )
        ^ toggle_parity
    )


def _find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical keys, followed by the total length."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def _slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = _find_run_offsets(
        *(batch[name].to_numpy() for name in _SPLIT_KEY_FIELDS)
    )
    return (batch[start:end] for start, end in pairwise(boundaries) if start < end)
