"""Exact substring deduplication of long passages using suffix arrays (Lee et al., 2022).

A corpus does not fit in one suffix array, so it is partitioned across many in a way that always
co-locates identical *windows* (substrings of the minimum length):

1. A window's *anchor* is its minimizer: the fixed-length substring with the lowest hash. Identical
   windows have identical anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor cannot contain a duplicate, so its bytes are never shuffled.
3. The remaining segments are routed to their anchor's suffix array. Two representatives are enough
   for each set of identical segments.
4. An anchor with too many distinct segments is a hot key (flagged ``crowded``) and is salted across
   several arrays. Each array forwards one copy of each distinct window to the next round, which
   repartitions by longer anchors. The final anchor is the window itself, so every array stays small
   however repetitive the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ampcast.llm.arrays import (
    SpanHasher,
    changes,
    flatten_bytes,
    concat_ranges,
    split_batches,
)
from ampcast.llm.suffix_array import compute_lcp_array, build_suffix_array
from ampcast.llm.tables import lookup_join, store, stored, select_texts
from ampcast.llm.tasks import Batches, map_batches

MIN_BYTES = 400
MAX_VARIANTS = 1024

# Text is processed in blocks of 2**_BLOCK_BITS bytes, small enough to stay in the CPU cache.
_BLOCK_BITS = 17
_BLOCK_BYTES = 1 << _BLOCK_BITS
# Periodic text can repeat one anchor indefinitely, so segments are split after this many windows.
_SEGMENT_WINDOWS = 1024
# Anchors with at most _FEW_VARIANTS variants are routed by text position, in ranges of
# 2**_RANGE_BITS bytes. This co-locates overlapping segments, so the overlap is shuffled only once.
_FEW_VARIANTS = 16
_RANGE_BITS = 14

_LOCATION_COLUMNS = ("doc_id", "start", "stop")
# A piece of a document is keyed by the document id and its start offset.
_PIECE_KEY = ["doc_id", "origin"]
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def dedup_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Text is compared as UTF-8 bytes, and matches never cross document boundaries. Occurrences may be
    in the same document and may overlap; all of them are removed. Duplicates are detected in the
    original input, not in the text left after removal.

    Null text is treated as empty. Null and duplicate ids are handled by
    :func:`~ampcast.llm.tables.deduplicate_by_id`, so a duplicate row does not count as duplicate
    text. Other columns are ignored, and empty input produces no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a duplicate substring to remove.
        max_variants: Limit on distinct segments per anchor in one suffix array. Affects only the
            execution plan, never the result.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
        ``spans`` as ``start`` and ``stop`` byte offsets, and the ``kept`` bytes, which may end
        mid-character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    data = coalesce("text", lit("")).cast("binary").alias("data")
    docs = select_texts(docs).select("doc_id", data)
    docs_with_spans = docs.join(
        _find_repeated_spans(docs, min_bytes, max_variants), "doc_id", "left"
    )
    schema = (
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>,"
        " kept binary"
    )
    return map_batches(docs_with_spans, _remove_spans, schema)


@stored
def _find_repeated_spans(docs: DataFrame, width: int, max_variants: int) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    pieces = docs.withColumn("origin", lit(0).cast("long"))
    spans = []
    for anchor_bytes in sorted({width - width * 2 // 3, width - width // 8, width}):
        segments = _find_shared_segments(pieces, width, anchor_bytes)
        location = struct(*_LOCATION_COLUMNS, "origin")
        variants = store(
            segments.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"),
                array_distinct(array(F.min(location), F.max(location))).alias(
                    "examples"
                ),
            )
        )
        # A segment's two representatives match in full, as do any further copies, so mark those
        # copies as duplicates without searching them.
        frequent = variants.where("copies > 2").select("anchor", "digest")
        spans.append(
            lookup_join(segments, frequent, frequent.columns, "left_semi").select(
                *_LOCATION_COLUMNS
            )
        )
        representatives = _route_representatives(
            variants, max_variants if anchor_bytes < width else None
        )
        routed = _extract_segment_bytes(pieces, representatives, width).repartition(
            "route"
        )
        search = partial(_search_routes, width=width)
        schema = "doc_id long, start long, stop long, data binary"
        results = store(
            map_batches(routed.sortWithinPartitions("route"), search, schema)
        )
        spans.append(results.where(isnull("data")).select(*_LOCATION_COLUMNS))
        pieces = (
            results.where(isnotnull("data"))
            .withColumnRenamed("start", "origin")
            .drop("stop")
        )
        if pieces.isEmpty():
            break
    span_list = collect_list(struct("start", "stop")).alias("spans")
    return reduce(DataFrame.union, spans).groupBy("doc_id").agg(span_list)


@stored
def _find_shared_segments(
    pieces: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations and 128-bit digests of segments whose anchor occurs more than once."""
    schema = (
        "anchor long, occurrences long, digest binary, doc_id long, origin long, start long,"
        " stop long"
    )
    split = partial(_split_into_segments, width=width, anchor_bytes=anchor_bytes)
    segments = store(map_batches(pieces, split, schema))
    counts = segments.groupBy("anchor").agg(F.sum("occurrences").alias("occurrences"))
    shared_anchors = store(counts.where("occurrences > 1").select("anchor"))
    return lookup_join(
        segments.drop("occurrences"), shared_anchors, ["anchor"], "left_semi"
    )


@stored
def _route_representatives(variants: DataFrame, max_variants: int | None) -> DataFrame:
    """Return each representative's location and ``route``, its suffix array's partition key."""
    first = F.min(col("examples")[0])
    count = F.count("*")
    locality_key = xxhash64(first["doc_id"], shiftright(first["start"], _RANGE_BITS))
    anchors = variants.groupBy("anchor").agg(
        when(count <= _FEW_VARIANTS, locality_key)
        .otherwise(col("anchor"))
        .alias("route"),
        ceil(count / (max_variants or count)).alias("arrays"),
    )
    route = xxhash64("route", pmod(xxhash64("digest"), "arrays")).alias("route")
    return lookup_join(variants, store(anchors), ["anchor"]).select(
        route, (col("arrays") > 1).alias("crowded"), inline("examples")
    )


@stored
def _extract_segment_bytes(
    pieces: DataFrame, segments: DataFrame, width: int
) -> DataFrame:
    """Extract the bytes of ``segments``, merging consecutive segments with the same route."""
    segment_list = sort_array(collect_list(struct("start", "stop", "route", "crowded")))
    joined = pieces.join(
        store(segments.groupBy(*_PIECE_KEY).agg(segment_list.alias("segments"))),
        _PIECE_KEY,
    )
    schema = "route long, crowded boolean, doc_id long, start long, data binary"
    return map_batches(joined, partial(_slice_pieces, width=width), schema)


def _split_into_segments(batches: Batches, width: int, anchor_bytes: int) -> Batches:
    for batch in split_batches(batches, "data", 8 * _BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        shifts = batch["origin"].to_numpy() - offsets[:-1]
        window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        bounds, buffer = np.concatenate([offsets, window_ends]), memoryview(data)
        for block_start in range(0, len(data) - width + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + width - 1]
            hashes = SpanHasher(block).windows(anchor_bytes)
            minimizer_positions = _find_minimizer_positions(
                hashes, width - anchor_bytes + 1
            )
            block_stop = block_start + len(minimizer_positions)
            is_start = changes(minimizer_positions)
            is_start[
                bounds[(bounds >= block_start) & (bounds < block_stop)] - block_start
            ] = True
            starts = np.flatnonzero(is_start) + block_start
            stops = np.append(starts[1:], block_stop) + width - 1
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts < window_ends[rows]
            starts, stops, rows = starts[in_bounds], stops[in_bounds], rows[in_bounds]
            if not len(rows):
                continue

            anchors = hashes[minimizer_positions[starts - block_start]].view(np.int64)
            chunk_ids = (starts + shifts[rows]) // _SEGMENT_WINDOWS
            run_starts = np.flatnonzero(changes(anchors, rows, chunk_ids))
            occurrences = np.diff(run_starts, append=len(rows))
            starts, stops, rows = (
                starts[run_starts],
                stops[run_starts + occurrences - 1],
                rows[run_starts],
            )
            spans = zip(starts.tolist(), stops.tolist())
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts],
                    "occurrences": occurrences,
                    "digest": [xxhash.xxh3_128_digest(buffer[a:b]) for a, b in spans],
                    **{name: batch[name].take(rows) for name in _PIECE_KEY},
                    "start": starts + shifts[rows],
                    "stop": stops + shifts[rows],
                }
            )


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's leftmost minimum, by the upper 32 hash bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _slice_pieces(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches, "data", 8 * _BLOCK_BYTES):
        rows = []
        for piece in batch.to_pylist():
            merged = []
            for start, stop, *routing in map(dict.values, piece["segments"]):
                if merged and merged[-1][1:] == (start + width - 1, routing):
                    start = merged.pop()[0]
                merged.append((start, stop, routing))
            for start, stop, routing in merged:
                data = piece["data"][start - piece["origin"] : stop - piece["origin"]]
                rows.append((*routing, piece["doc_id"], start, data))
        names = ["route", "crowded", "doc_id", "start", "data"]
        yield pa.record_batch(list(zip(*rows)), names=names)


def _search_routes(batches: Batches, width: int) -> Batches:
    """Buffer whole routes to a size threshold, then search each buffer with one suffix array."""
    pieces = (
        row
        for batch in split_batches(batches, "data", _BLOCK_BYTES)
        for row in batch.to_pylist()
    )
    buffer, buffered_bytes = [], 0
    for _, route_pieces in groupby(pieces, itemgetter("route")):
        if buffered_bytes >= 2 * _BLOCK_BYTES:
            yield from _find_repeated_windows(buffer, width)
            buffer, buffered_bytes = [], 0
        for piece in route_pieces:
            buffer.append(piece)
            buffered_bytes += len(piece["data"])
    if buffer:
        yield from _find_repeated_windows(buffer, width)


def _find_repeated_windows(pieces: list[dict], width: int) -> Batches:
    """Yield runs of duplicate windows with null data, then runs for the next round with data."""
    table = pa.RecordBatch.from_pylist(pieces)
    text, offsets = flatten_bytes(table["data"])
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(np.diff(offsets) - width + 1, offsets[:-1])] = True
    suffixes = build_suffix_array(text, width)
    suffixes = suffixes[is_window[suffixes]]
    matches_next = compute_lcp_array(text, suffixes, width) == width

    is_duplicate, is_forwarded = np.zeros((2, len(text)), bool)
    is_duplicate[suffixes[:-1][matches_next]] = is_duplicate[
        suffixes[1:][matches_next]
    ] = True
    is_forwarded[
        np.minimum.reduceat(suffixes, np.flatnonzero(np.append(True, ~matches_next)))
    ] = True
    is_forwarded &= np.repeat(table["crowded"], np.diff(offsets))
    for mask in (is_duplicate, is_forwarded):
        is_start = changes(mask)
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        stops = np.append(starts[1:], len(text))[mask[starts]] + width - 1
        starts = starts[mask[starts]]
        rows = np.searchsorted(offsets, starts, "right") - 1
        shifts = table["start"].to_numpy()[rows] - offsets[rows]
        data = [
            None if mask is is_duplicate else text[a:b].tobytes()
            for a, b in zip(starts, stops)
        ]
        locations = [table["doc_id"].take(rows), starts + shifts, stops + shifts]
        yield pa.record_batch(
            [*locations, pa.array(data, pa.binary())],
            names=[*_LOCATION_COLUMNS, "data"],
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches, "data", 32 * _BLOCK_BYTES):
        texts = batch["data"].to_pylist()
        spans = [
            list(_merge_spans(doc_spans or []))
            for doc_spans in batch["spans"].to_pylist()
        ]
        deduped_texts = []
        for text, removed_spans in zip(texts, spans):
            bounds = [
                0,
                *(offset for span in removed_spans for offset in span),
                len(text),
            ]
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(deduped)
                    for text, deduped in zip(texts, deduped_texts)
                ],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept": deduped_texts,
            }
        )


def _merge_spans(spans: list[dict]) -> Iterator[tuple[int, int]]:
    sorted_spans = sorted(map(itemgetter("start", "stop"), spans))
    if sorted_spans:
        start, stop = sorted_spans[0]
        for next_start, next_stop in sorted_spans:
            if next_start > stop:
                yield start, stop
                start = next_start
            stop = max(stop, next_stop)
        yield start, stop
