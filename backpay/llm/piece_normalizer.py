"""SentencePiece text normalization that tracks the source offset of every output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from backpay.llm.batches import Ragged, sizes_to_offsets, concat_ranges

SPACE = ord(" ")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Aligned(NamedTuple):
    """Normalized texts, with the offset of each byte's source character and each text's source end offset."""

    text: Ragged
    origins: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> "Aligned":
        """Filter the bytes of each text by a boolean mask."""
        return (
            self
            if mask.all()
            else Aligned(self.text.where(mask), self.origins[mask], self.ends)
        )


class CharacterMap:
    """A precompiled character map: a double-array trie over bytes, followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each trie unit, as defined by the file format.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 > 0
        self._jump = units >> 10 << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, source: Ragged) -> Aligned:
        """Apply the rules left to right by longest-prefix match, copying unmatched characters unchanged."""
        data = source.values
        starts = np.flatnonzero(_is_char_start(data))
        widths = np.diff(starts, append=len(data))
        match_lengths, replacement_offsets = self._longest_rules(source, starts)

        # Only a multi-character match can consume the characters that follow its start.
        is_emitted = np.ones(len(starts), bool)
        consumed_until = 0
        for char_idx in np.flatnonzero(match_lengths > widths):
            if starts[char_idx] >= consumed_until:
                consumed_until = starts[char_idx] + match_lengths[char_idx]
                is_emitted[char_idx + 1 : np.searchsorted(starts, consumed_until)] = (
                    False
                )

        has_rule = match_lengths > 0
        rule_offsets = replacement_offsets[has_rule]
        widths[has_rule] = (
            self._terminators[np.searchsorted(self._terminators, rule_offsets)]
            - rule_offsets
        )
        widths *= is_emitted
        copy_starts = np.where(has_rule, len(data) + replacement_offsets, starts)
        output = np.concatenate([data, self._replacements])[
            concat_ranges(copy_starts, widths)
        ]
        offsets = sizes_to_offsets(widths)[np.searchsorted(starts, source.offsets)]
        return Aligned(
            Ragged(output, offsets), np.repeat(starts, widths), source.offsets[1:]
        )

    def _longest_rules(
        self, source: Ragged, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all starts at once; return each longest match's byte length and replacement offset."""
        text_ends = source.offsets[np.searchsorted(source.offsets, starts, "right")]
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jump[0])
        depth = 0
        while len(active):
            byte = source.values[starts[active] + depth]
            depth += 1
            nodes ^= byte
            has_transition = self._label[nodes] == byte
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            nodes ^= self._jump[nodes]
            match_lengths[active[is_terminal]] = depth
            replacement_offsets[active[is_terminal]] = self._value[nodes[is_terminal]]
            has_more = starts[active] + depth < text_ends[active]
            active, nodes = active[has_more], nodes[has_more]
        return match_lengths, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    """A SentencePiece model's normalizer. Its output uses plain spaces in place of ``SPACE_MARK``."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def __call__(self, source: Ragged) -> Aligned:
        """Normalize texts, which must be valid UTF-8."""
        if self.character_map:
            aligned = self.character_map.rewrite(source)
        else:
            char_starts = np.arange(
                len(source.values), dtype=np.int32
            ) * _is_char_start(source.values)
            aligned = Aligned(
                source, np.maximum.accumulate(char_starts), source.offsets[1:]
            )
        if self.remove_extra_whitespaces:
            aligned = _strip_trailing_spaces(
                _marks_to_spaces(_collapse_spaces(aligned))
            )
            needs_prefix = aligned.text.sizes > 0
            prefix_origins = aligned.origins[aligned.text.offsets[:-1][needs_prefix]]
        else:
            aligned = _marks_to_spaces(aligned)
            needs_prefix = source.sizes > 0
            prefix_origins = source.offsets[:-1][needs_prefix]
        if not self.add_dummy_prefix:
            return aligned
        data, offsets = aligned.text
        prefix_positions = offsets[:-1][needs_prefix]
        text = Ragged(
            np.insert(data, prefix_positions, SPACE),
            offsets + sizes_to_offsets(needs_prefix),
        )
        return Aligned(
            text,
            np.insert(aligned.origins, prefix_positions, prefix_origins),
            aligned.ends,
        )


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _find_space_runs(text: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every run of spaces. Runs never cross text boundaries."""
    is_space = text.values == SPACE
    continues_run = np.zeros(len(is_space) + 1, bool)
    continues_run[1:-1] = is_space[1:] & is_space[:-1]
    continues_run[text.offsets] = False
    starts = np.flatnonzero(is_space & ~continues_run[:-1])
    return starts, np.flatnonzero(is_space & ~continues_run[1:]) + 1 - starts


def _collapse_spaces(aligned: Aligned) -> Aligned:
    """Drop leading spaces and collapse every other run to the spaces produced by its first source character."""
    starts, lengths = _find_space_runs(aligned.text)
    space_positions = concat_ranges(starts, lengths)
    run_starts = np.repeat(starts, lengths)
    keep = np.ones(len(aligned.origins), bool)
    is_leading = np.isin(run_starts, aligned.text.offsets)
    keep[space_positions] = (
        aligned.origins[space_positions] == aligned.origins[run_starts]
    ) & ~is_leading
    return aligned.where(keep)


def _strip_trailing_spaces(aligned: Aligned) -> Aligned:
    starts, lengths = _find_space_runs(aligned.text)
    is_trailing = np.isin(starts + lengths, aligned.text.offsets)
    starts = starts[is_trailing]
    lengths = lengths[is_trailing]
    ends = aligned.ends.copy()
    keep = np.ones(len(aligned.origins), bool)
    ends[np.searchsorted(aligned.text.offsets, starts, "right") - 1] = aligned.origins[
        starts
    ]
    keep[concat_ranges(starts, lengths)] = False
    return aligned._replace(ends=ends).where(keep)


def _marks_to_spaces(aligned: Aligned) -> Aligned:
    """Replace each literal ``SPACE_MARK`` with a space, since the two are encoded identically."""
    data, (first, second, third) = aligned.text.values, SPACE_MARK.encode()
    candidates = np.flatnonzero(data == first)
    mark_starts = candidates[
        (data[candidates + 1] == second) & (data[candidates + 2] == third)
    ]
    data, keep = data.copy(), np.ones(len(data), bool)
    data[mark_starts], keep[mark_starts + 1], keep[mark_starts + 2] = (
        SPACE,
        False,
        False,
    )
    return aligned._replace(text=Ragged(data, aligned.text.offsets)).where(keep)
