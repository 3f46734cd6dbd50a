"""Suffix array construction for a bounded batch of bytes, using two-stage sorting.

Based on Itoh and Tanaka (1999), with the S/L suffix types of Ko and Aluru (2003).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ampcast.llm.arrays import changes, concat_ranges, sorted_distinct

# Number of suffix bytes copied into comparison keys per pass.
_KEY_BYTES = 16 << 20
_WORD_BYTES = 8


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions in ``text``, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. Each L-type
    suffix is induced from its successor, which an ascending scan of the buckets has already placed.
    """
    if not len(text):
        return np.empty(0, np.int64)
    run_starts = np.flatnonzero(changes(text))
    run_lengths = np.diff(run_starts, append=len(text))
    run_bytes = text[run_starts]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = _sort_by_prefix(text, np.flatnonzero(is_s_type), depth)
    bounds = np.searchsorted(text[s_suffixes], np.arange(257))

    run_length_at = np.repeat(run_lengths, run_lengths)
    induced = defaultdict(list, {int(text[-1]): [np.array([len(text) - 1])]})
    buckets = []
    for byte in sorted_distinct(run_bytes).tolist():
        # Each suffix induced so far is at the end of a run of this byte. Expand the runs in the
        # order a sequential scan would add them to this bucket, one position back at a time.
        run_ends = np.concatenate([s_suffixes[:0], *induced.pop(byte, [])])
        steps = concat_ranges(run_length_at[run_ends])
        l_suffixes = np.repeat(run_ends, run_length_at[run_ends]) - steps
        l_suffixes = l_suffixes[np.argsort(steps, kind="stable")]
        bucket = np.concatenate(
            [l_suffixes, s_suffixes[bounds[byte] : bounds[byte + 1]]]
        )
        buckets.append(bucket)

        predecessors = bucket[bucket > 0] - 1
        predecessors = predecessors[text[predecessors] > byte]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for group in np.split(
            predecessors, np.flatnonzero(changes(text[predecessors]))
        )[1:]:
            induced[int(text[group[0]])].append(group)
    return np.concatenate(buckets)


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent ``suffixes``, capped at ``depth``."""
    padded = _pad_text(text, depth)
    left = suffixes[:-1]
    right = suffixes[1:]
    lengths = np.full(len(left), depth)
    tied, offset = np.arange(len(left)), 0
    while len(tied) and offset < depth:
        width = _next_key_width(len(tied), offset, depth)
        windows = sliding_window_view(padded[offset:], width)
        mismatches = windows[left[tied]] != windows[right[tied]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(tied)), first_mismatch]
        lengths[tied[has_mismatch]] = offset + first_mismatch[has_mismatch]
        tied, offset = tied[~has_mismatch], offset + width
    return np.minimum(lengths.clip(max=depth), len(text) - np.maximum(left, right))


def _sort_by_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes, breaking ties with progressively longer prefixes."""
    padded = _pad_text(text, depth)
    tied, offset = np.arange(len(suffixes)), 0
    group_ids = np.zeros(len(suffixes), ">u4")
    while len(tied) and offset < depth:
        width = _next_key_width(len(tied), offset, depth)
        keys = sliding_window_view(padded[offset:], width)[suffixes[tied]]
        if offset:
            keys = (
                np.hstack([group_ids[:, None].view(np.uint8), keys])
                .view(f"S{4 + width}")
                .ravel()
            )
        else:
            keys = keys.view(">u8").ravel().astype(np.uint64)
        key_order = np.argsort(keys, stable=offset > 0)
        suffixes[tied] = suffixes[tied][key_order]
        is_group_start = changes(keys[key_order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        group_ids = np.cumsum(is_group_start)[is_tied].astype(">u4")
        offset += width
    return suffixes


def _next_key_width(num_rows: int, offset: int, depth: int) -> int:
    return max(
        _WORD_BYTES,
        min(depth - offset, 6 * offset - 4 * _WORD_BYTES, _KEY_BYTES // num_rows),
    )


def _pad_text(text: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate([text, np.zeros(depth + _WORD_BYTES, np.uint8)])
