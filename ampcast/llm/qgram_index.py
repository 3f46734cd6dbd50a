"""Approximate matching of many short patterns using a q-gram filter and banded alignment.

By the q-gram lemma, a pattern of ``m`` characters that matches with at most ``k`` edits shares at
least ``m + 1 - q (k + 1)`` q-grams with the text, on ``k + 1`` adjacent diagonals. Diagonal bands
that overlap by ``k`` therefore give no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from ampcast.llm.arrays import (
    GOLDEN_RATIO_64,
    split_by_cost,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)

# A q-gram is encoded by packing the low byte of each character into one 64-bit integer.
MAX_Q = 8
_SPACE = ord(" ")
# A band starts every 32 diagonals. Each hit is packed into an integer, with the band in the high
# bits and the pattern position in the low bits.
_BAND_BITS = 5
_POSITION_BITS = 32
_POSITION_BATCH_SIZE = 1 << 19
_HIT_BATCH_SIZE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 4096


class NormalizedTexts:
    """Texts concatenated as lowercase code points, with a single space after each word.

    Attributes:
        codes: The code points, with ``gap`` zeros of padding around each text. Zeros never match.
        starts: Start offset of each text in ``codes``.
        lengths: Length of each text, excluding its trailing space.
    """

    def __init__(self, texts: Sequence[str], gap: int) -> None:
        raw = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        folded = _build_case_fold_table().take(raw)
        is_word_char = folded != _SPACE
        self._kept = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
        self._raw_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._bounds = np.searchsorted(self._kept, self._raw_starts)
        self.starts = self._bounds[:-1] + gap * np.arange(1, len(texts) + 1)
        self.lengths = np.maximum(np.diff(self._bounds) - 1, 0)
        padding = np.zeros(gap, np.uint32)
        chunks = np.split(folded[self._kept], self._bounds[:-1])
        self.codes = np.concatenate(
            [part for chunk in chunks for part in (chunk, padding)]
        )

    def raw_offsets(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in ``codes`` to the nearest offsets in the original ``texts``."""
        relative = np.clip(positions - self.starts[texts], 0, self.lengths[texts] - 1)
        return self._kept[self._bounds[texts] + relative] - self._raw_starts[texts]


class QGramIndex:
    """Q-gram index of patterns, given as slices of one ``codes`` array sorted by start offset."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        edits: np.ndarray,
        q: int,
    ) -> None:
        self._codes = codes
        self._starts = starts
        self._lengths = lengths
        self._edits = edits
        self._q = q
        self._least_hits = lengths + 1 - q * (edits + 1)
        self._longest = int(lengths.max())
        self._overlap = int(edits.max())
        self._band = (1 << _BAND_BITS) + self._overlap

        positions = sorted_distinct(concat_ranges(lengths - q + 1, starts))
        self._slot_bits = (4 * len(positions)).bit_length()
        grams = self._grams(codes)[positions]
        slots = self._slots(grams)
        slot_order = np.argsort(slots)
        self._entry_grams = grams[slot_order]
        self._entry_places = positions[slot_order]
        sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = sizes > 0
        self._slot_starts = lengths_to_offsets(sizes).astype(np.int32)

    @property
    def reach(self) -> int:
        """Maximum span of text read for one match; texts must be at least this far apart."""
        return self._longest + self._band + MAX_Q

    def search(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pattern indices, edit distances and end offsets of matches within the edit limits.

        A pattern is reported once per matching band, with its best match in that band.
        """
        for hits in self._hits(text):
            patterns, band_starts = self._regions(hits)
            for offset in range(0, len(patterns), _ALIGNMENT_BATCH_SIZE):
                batch = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                yield from self._align(text, patterns[batch], band_starts[batch])

    def _grams(self, codes: np.ndarray) -> np.ndarray:
        low_bytes = np.concatenate([codes.astype(np.uint8), np.zeros(MAX_Q, np.uint8)])
        return np.ndarray(len(codes), "<u8", low_bytes, strides=1) & np.uint64(
            256**self._q - 1
        )

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams * GOLDEN_RATIO_64 >> 64 - self._slot_bits).view(np.int64)

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits for overlapping text chunks, repeating a hit for each band it is in."""
        for offset in range(0, len(text), _POSITION_BATCH_SIZE):
            grams = self._grams(
                text[offset : offset + _POSITION_BATCH_SIZE + self.reach]
            )
            slots = self._slots(grams)
            positions = np.flatnonzero(self._occupied.take(slots))
            entry_starts = self._slot_starts.take(slots[positions])
            counts = self._slot_starts.take(slots[positions] + 1) - entry_starts
            for start, stop in split_by_cost(counts, _HIT_BATCH_SIZE):
                batch = slice(
                    start, np.searchsorted(positions, positions[stop - 1] + self.reach)
                )
                text_positions = np.repeat(positions[batch], counts[batch])
                entries = concat_ranges(counts[batch], entry_starts[batch])
                is_equal = self._entry_grams.take(entries) == grams.take(text_positions)
                pattern_positions = self._entry_places.take(entries[is_equal])
                diagonals = text_positions[is_equal] + offset - pattern_positions
                bands, band_offsets = (
                    diagonals >> _BAND_BITS,
                    diagonals & (1 << _BAND_BITS) - 1,
                )
                hits = (bands << _POSITION_BITS) + pattern_positions
                overlap_hits = [
                    hits[band_offsets + (lag << _BAND_BITS) < self._band]
                    - (lag << _POSITION_BITS)
                    for lag in range(1, (self._band >> _BAND_BITS) + 1)
                ]
                yield np.sort(np.concatenate([hits, *overlap_hits]))

    def _regions(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the patterns with enough hits in a band, and each band's start in the text."""
        shifted_hits = hits[int(self._least_hits.min()) - 1 :]
        candidates = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)] < self._longest
        )
        bands, pattern_positions = np.divmod(hits[candidates], 1 << _POSITION_BITS)
        # Check each pattern only at its first hit: it must start after the band's previous hit.
        gap = np.where(
            candidates > 0, hits[candidates] - hits[candidates - 1], self._longest
        )
        low = np.searchsorted(
            self._starts, pattern_positions - np.minimum(gap, self._longest), "right"
        )
        counts = np.searchsorted(self._starts, pattern_positions, "right") - low
        patterns = concat_ranges(counts, low)
        bands = np.repeat(bands, counts)
        last_required = np.repeat(candidates, counts) + self._least_hits[patterns] - 1
        last_gram = self._starts[patterns] + self._lengths[patterns] - self._q
        has_min_hits = (
            hits.take(last_required, mode="clip")
            <= (bands << _POSITION_BITS) + last_gram
        )
        has_min_hits &= last_required < len(hits)
        return (
            patterns[has_min_hits],
            ((bands << _BAND_BITS) + self._starts[patterns])[has_min_hits],
        )

    def _align(
        self, text: np.ndarray, patterns: np.ndarray, band_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute banded edit distances for all regions at once, one pattern row at a time."""
        diagonals = np.arange(self._band, dtype=np.int16)[:, None]
        costs = np.zeros((self._band, len(patterns)), np.int16)
        chars = text.take(band_starts + diagonals)
        matches = []
        starts, lengths, edits = (
            x[patterns] for x in (self._starts, self._lengths, self._edits)
        )
        for row in range(self._longest):
            prev_costs = costs
            costs = costs + (chars != self._codes.take(starts + row, mode="clip"))
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for step in 1 << np.arange(self._overlap.bit_length(), dtype=np.int16):
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            chars = np.vstack([chars[1:], text.take(band_starts + row + self._band)])

            min_costs = costs.min(axis=0)
            if (is_match := (min_costs <= edits) & (lengths == row + 1)).any():
                ends = (
                    band_starts[is_match] + row + 1 + costs[:, is_match].argmin(axis=0)
                )
                matches.append((patterns[is_match], min_costs[is_match], ends))
            # Most regions exceed their edit limit early. Prune once a quarter are inactive.
            is_active = (min_costs <= edits) & (lengths > row + 1)
            if 4 * np.count_nonzero(is_active) <= 3 * len(is_active):
                state = (patterns, band_starts, starts, lengths, edits, costs, chars)
                patterns, band_starts, starts, lengths, edits, costs, chars = (
                    values.compress(is_active, axis=-1) for values in state
                )
                if not len(patterns):
                    break
        if matches:
            yield tuple(map(np.concatenate, zip(*matches)))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to lowercase if it is a letter, mark or digit, otherwise to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return np.frombuffer("".join(folded).encode("utf-32-le"), np.uint32)
