"""Exact and near-duplicate line removal across a corpus.

Candidate pairs come from SimHash fingerprints (Charikar, 2002) split into blocks (Manku, Jain and
Das Sarma, 2007). Blocks rarely match after more than a minor edit, so lines that share a key from
:mod:`~ampcast.llm.line_keys` are also compared. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import batched, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count,
    endswith,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    log2,
    nullifzero,
    pmod,
    posexplode,
    posexplode_outer,
    position,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    startswith,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ampcast.llm.components import connected_components, relabel
from ampcast.llm.line_keys import (
    SHORT_LINE_CHARS,
    band_keys,
    generate_deletion_keys,
    edit_budget,
)
from ampcast.llm.tables import (
    join_by_id,
    lookup_join,
    session_settings,
    store,
    stored,
    select_texts,
    normalize_text,
)
from ampcast.runtime.session import get_target_parallelism

# SimHash bit counters are packed into lanes of a long and summed together. To prevent lane
# overflow, word weights (half the word length) are capped and long lines are aggregated in chunks.
LANES = 6
LANE_BITS = 10
SUMS_PER_BLOCK = 5
BLOCK_BITS = LANES * SUMS_PER_BLOCK
MAX_WEIGHT = 4
STRETCH_WORDS = (2**LANE_BITS - 1) // MAX_WEIGHT
# Maximum phrase length, in words, for which consecutive repeats count as distinct features.
MAX_PERIOD = 4

# Edit distance takes quadratic time, so lines are first compared in chunks of 2 * sqrt(length)
# characters. Each chunk is located in the other line by searching for a prefix of this length.
_PROBE_CHARS = 12
_TASK_PAIRS = 10_000
# Unrelated text exhausts an edit budget within roughly this many characters per edit.
_END_CHARS_PER_EDIT = 1.6
# Minimum edit budget at which comparing character counts is cheaper than aligning prefixes and
# suffixes, provided the budget allows _EDITS_PER_LETTER edits per distinct character.
_COUNTED_BUDGET = 400
_EDITS_PER_LETTER = 8
# Buckets with more lines than this have too many pairs to materialise.
_CROWD_LINES = 32
# Process bands in batches to keep shuffle files small.
_BANDS_PER_PASS = 4

# The JVM lower-cases accented text ten times as fast as ICU. Disabling ANSI mode is safe because
# only hashes can overflow.
_QUICK_SETTINGS = {
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.ansi.enabled": "false",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Configuration for near-duplicate line matching.

    Attributes:
        min_similarity: Minimum edit similarity (1 - distance / longer length) of normalised lines.
        blocks: Number of 30-bit blocks per fingerprint. Lines whose Hamming distance is below this
            number are guaranteed to share a block and be compared; others are compared if a block
            happens to match. More blocks improve recall at a proportional cost.
        max_bit_share: Maximum fraction of fingerprint bits that may differ before a shared block
            is treated as a random collision.
        tile_rows: Number of lines sharing a block or key to assign to one task.
        bands: Number of MinHash bands. Lines that share a band are compared regardless of their
            fingerprints. More bands improve recall for heavily edited lines.
    """

    min_similarity: float = 0.8
    blocks: int = 4
    max_bit_share: float = 0.25
    tile_rows: int = 256
    bands: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or min(self.blocks, self.tile_rows, self.bands) < 1
        ):
            raise ValueError(f"Impossible settings: {self}.")


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines, keeping one occurrence per cluster of identical or similar lines.

    Text is split on ``\\n``, and each line is normalised to lower-case words separated by single
    spaces. Identical lines, detected by a 64-bit hash, always share a cluster. Distinct lines are
    linked if they satisfy ``matching``. In each connected component, the occurrence with the lowest
    ``doc_id`` and line number is kept verbatim.

    Lines without words are never removed. Null text stays null and has no lines; empty text has
    one. Invalid or duplicate ids are handled by :func:`~ampcast.llm.tables.deduplicate_by_id`.
    Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``, the deduplicated ``text``, the original line count
        ``n_lines``, and ``n_removed``.
    """
    docs = select_texts(docs)
    with session_settings(docs.sparkSession, _QUICK_SETTINGS):
        duplicates = _find_duplicate_lines(docs, matching)
    marked = join_by_id(docs, duplicates, "left").select(
        "doc_id",
        "text",
        split("text", "\n").alias("lines"),
        coalesce("surplus", array()).alias("surplus"),
    )
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), array_size(lines) - 1), "surplus")
    deduped_text = array_join(
        transform(retained_indices, lambda number: lines[number]), "\n"
    )
    return marked.select(
        "doc_id",
        when(size("surplus") > 0, deduped_text).otherwise(col("text")).alias("text"),
        zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
        size("surplus").cast("long").alias("n_removed"),
    )


def compute_fingerprints(docs: DataFrame, blocks: int) -> DataFrame:
    """Compute a SimHash fingerprint for each line that contains words.

    Returns:
        ``doc_id``, ``line_number``, the line hash ``line``, ``chars`` and ``simhash``.
    """
    keys = ["doc_id", "line_number", "line"]
    sum_indices = range(blocks * SUMS_PER_BLOCK)
    lines = _explode_lines(docs).select(*keys, split("wording", " ").alias("words"))
    # An inner explode would make Spark tokenise each line again for its non-empty check.
    words = lines.select("*", posexplode_outer("words").alias("place", "word"))
    words = words.withColumn("feature", xxhash64("word", _repetition_index()))
    chunk_index = when(
        size("words") > STRETCH_WORDS, expr(f"place DIV {STRETCH_WORDS}")
    )
    features = words.where(col("word") != "").select(
        *keys,
        chunk_index.otherwise(-1).alias("stretch"),
        (length("word") + least("place", lit(1))).alias("chars"),
        expr(f"least(greatest(octet_length(word) >> 1, 1), {MAX_WEIGHT})").alias(
            "weight"
        ),
        *[
            xxhash64(lit(n), "feature").alias(f"hash_{n}")
            for n in sum_indices[::LANE_BITS]
        ],
    )
    bit_counts = features.groupBy(*keys, "stretch").agg(
        *[F.sum(name).alias(name) for name in ("chars", "weight")],
        *[F.sum(_weighted_bits(n)).alias(f"sum_{n}") for n in sum_indices],
    )
    simhash = array(*[_majority_bits(block) for block in range(blocks)]).alias(
        "simhash"
    )
    counters = when(
        col("stretch") >= 0, array(*[f"sum_{n}" for n in sum_indices], "weight")
    )
    chunks = store(
        bit_counts.select(*keys, "chars", simhash, counters.alias("counters"))
    )
    short_lines = chunks.where(isnull("counters")).drop("counters")
    long_lines = _merge_chunk_counters(
        chunks.where(isnotnull("counters")), keys, sum_indices
    )
    return short_lines.union(store(long_lines.select(*keys, "chars", simhash)))


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_number", "text")
        )
        .select("doc_id", "line_number", normalize_text(col("text")).alias("wording"))
        .select("*", xxhash64("wording").alias("line"))
    )


def _repetition_index() -> Column:
    """Return an index that increases with each consecutive repeat of a phrase, or null otherwise.

    Hashed as a single feature, the repeats would dominate the fingerprint and make all lines
    containing the phrase look similar.
    """

    def index_for_period(period: int) -> Column:
        matches = [
            get("words", col("place") - n * period) == col("word") for n in (1, 2)
        ]
        return when(matches[0] & matches[1], expr(f"place DIV {period}"))

    return coalesce(*map(index_for_period, range(1, MAX_PERIOD + 1)))


def _merge_chunk_counters(
    chunks: DataFrame, keys: list[str], sum_indices: range
) -> DataFrame:
    """Merge each long line's chunk counters into majority bits, encoded as one word of weight 1.

    Chunks are summed with only two lanes per long, so the totals cannot overflow.
    """
    half = LANES * LANE_BITS // 2
    lane_mask = 2**LANE_BITS - 1
    shifts = range(0, half, LANE_BITS)
    totals = [
        f"sum((counters[{n}] >> {shift}) & {lane_mask << half | lane_mask}L) AS total_{n}_{shift}"
        for n, shift in product(sum_indices, shifts)
    ]
    totals += ["sum(chars) AS chars", "sum(element_at(counters, -1)) AS total"]

    def build_majority_expr(n: int) -> str:
        return " + ".join(
            f"if(2 * ((total_{n}_{shift} >> {offset}) & {2**half - 1}) > total, {1 << shift + offset}L, 0)"
            for shift, offset in product(shifts, (0, half))
        )

    line_totals = chunks.groupBy(*keys).agg(*map(expr, totals))
    counters = [f"{build_majority_expr(n)} AS sum_{n}" for n in sum_indices]
    return line_totals.selectExpr(*keys, "chars", "1 AS weight", *counters)


def _replicate_across_lanes(value: Column | int) -> Column:
    return lit(sum(1 << lane * LANE_BITS for lane in range(LANES))) * value


def _weighted_bits(number: int) -> Column:
    shift = number % LANE_BITS
    bits = shiftrightunsigned(f"hash_{number - shift}", shift).bitwiseAND(
        _replicate_across_lanes(1)
    )
    return bits * col("weight")


def _majority_bits(block: int) -> Column:
    """Compute a block's bits by strict weighted majority and pack them into an int."""
    # After adding the bias, a lane's top bit is set only if its count exceeds half the weight.
    bias = _replicate_across_lanes(2 ** (LANE_BITS - 1) - 1 - shiftright("weight", 1))
    msb_mask = _replicate_across_lanes(2 ** (LANE_BITS - 1))
    bits = sum(
        shiftright(
            (col(f"sum_{block * SUMS_PER_BLOCK + n}") + bias).bitwiseAND(msb_mask), n
        )
        for n in range(SUMS_PER_BLOCK)
    )
    # Only the upper half of each lane is used, so the upper and lower lanes can be interleaved.
    packed = bits.bitwiseOR(shiftright(bits, BLOCK_BITS + SUMS_PER_BLOCK))
    return packed.bitwiseAND(2**BLOCK_BITS - 1).cast("int")


@stored
def _find_duplicate_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the line numbers to remove per document, omitting documents with none."""
    occurrences = compute_fingerprints(docs, matching.blocks).select(
        "line", "chars", "simhash", struct("doc_id", "line_number").alias("place")
    )
    near_dups = _cluster_similar_lines(docs, occurrences, matching)
    exact_dups = occurrences.groupBy("line").count().where("count > 1")
    groups = exact_dups.join(near_dups, "line", "full").select(
        "line", coalesce("group", "line")
    )
    groups = store(groups.toDF("line", "group"))
    members = store(
        lookup_join(occurrences.select("line", "place"), groups, ["line"]).drop("line")
    )
    canonical = store(members.groupBy("group").agg(F.min("place").alias("keeper")))
    to_drop = (
        lookup_join(members, canonical, ["group"])
        .where("place != keeper")
        .select("place.*")
    )
    return to_drop.groupBy("doc_id").agg(collect_list("line_number").alias("surplus"))


def _cluster_similar_lines(
    docs: DataFrame, occurrences: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Assign each bucketed ``line`` to a connected component, returned as ``group``.

    To avoid comparing all pairs, each bucket's lines are first compared with its pivot. After that,
    only pairs that span two components can change the result, and every such pair has a line
    outside the bucket's largest component. Only those lines are compared with all others, using
    an explicit list of unchecked pairs for small buckets and a tiled join for large ones.
    """
    members = _get_bucket_members(docs, occurrences, matching)
    wordings = store(_get_normalized_texts(docs, members))
    singletons = members.withColumn("group", col("line"))
    pivot_pairs = store(
        _generate_candidate_pairs(
            singletons.where("line = pivot"), singletons, matching
        )
    )
    components = connected_components(
        _verified(pivot_pairs, wordings, matching.min_similarity)
    )

    clustered = relabel(singletons, "group", components)
    component_sizes = clustered.groupBy("bucket", "group").count()
    stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        (F.sum("count") > _CROWD_LINES).alias("is_crowd"),
    )
    unresolved = store(
        lookup_join(clustered, store(stats.where("outsiders > 0")), ["bucket"])
    )
    small_buckets = unresolved.where("NOT is_crowd AND line != pivot")
    pairs = _generate_candidate_pairs(
        small_buckets.where("group != largest"), small_buckets, matching
    )
    checked_pairs = pivot_pairs.selectExpr("x.line AS low", "y.line AS high")
    pairs = store(
        pairs.join(checked_pairs, expr("x.line = low AND y.line = high"), "left_anti")
    )
    edges = _verified(pairs, wordings, matching.min_similarity)
    merged = connected_components(
        edges.union(_link_large_buckets(unresolved, wordings, matching))
    )
    return relabel(clustered.select("line", "group").distinct(), "group", merged)


@stored
def _get_bucket_members(
    docs: DataFrame, occurrences: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return one row per distinct line and shared bucket, with the line's ``first`` occurrence."""
    members = _find_shared_buckets(docs, occurrences, matching)
    candidates = lookup_join(
        occurrences, store(members.select("line").distinct()), ["line"]
    )
    lines = candidates.groupBy("line", "chars", "simhash").agg(
        F.min("place").alias("first")
    )
    num_tiles = ceil(count("*") / matching.tile_rows).alias("tiles")
    oversized = store(members.groupBy("bucket").agg(num_tiles).where("tiles > 1"))
    return (
        lookup_join(members, oversized, ["bucket"], "left")
        .fillna(1, "tiles")
        .join(lines, "line")
    )


@stored
def _find_shared_buckets(
    docs: DataFrame, occurrences: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return ``bucket``, ``line`` and ``pivot`` for each block or key shared by multiple lines."""
    bucket = shiftleft(col("pos").cast("long"), BLOCK_BITS) + col("col")
    blocks = occurrences.select("line", posexplode("simhash"))
    short = occurrences.where(col("chars") <= SHORT_LINE_CHARS)
    short = store(
        _get_normalized_texts(
            docs, short.groupBy("line").agg(F.min("place").alias("first"))
        )
    )
    deletion_keys = generate_deletion_keys(short, matching.min_similarity)
    batches = [blocks.select("line", bucket.alias("bucket")).union(deletion_keys)]

    # Deduplicate before the shuffle to avoid skew: all copies of a frequent line would otherwise
    # go to one task.
    lines = _explode_lines(docs).select("line", "wording").dropDuplicates(["line"])
    bands = store(band_keys(lines, matching.min_similarity, matching.bands))
    for band_cols in batched(bands.drop("line").columns, _BANDS_PER_PASS):
        batches.append(bands.select("line", explode(array(*band_cols)).alias("bucket")))
    return reduce(DataFrame.union, map(_filter_shared_entries, batches)).distinct()


@stored
def _filter_shared_entries(entries: DataFrame) -> DataFrame:
    # Shuffle only hashes to identify candidate lines.
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("line").alias("pivot"),
        F.max("line").alias("last"),
        count("*").alias("entries"),
    )
    shared = store(bucket_stats.where("pivot != last"))
    larger = lookup_join(
        entries, shared.where("entries > 2").select("bucket", "pivot"), ["bucket"]
    )
    # A similar pair shares many two-line buckets. Rekey them by the pair so they collapse into one.
    key = xxhash64("pivot", "last").bitwiseOR(lit(-(2**63)))
    bucket = when(col("bucket") < 0, key).otherwise(bitwise_not(key)).alias("bucket")
    line = explode(array("pivot", "last")).alias("line")
    return larger.distinct().unionByName(
        shared.where("entries = 2").select(bucket, line, "pivot")
    )


def _get_normalized_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Read the normalised text of each ``line`` in ``members`` from its ``first`` occurrence."""
    lookup = members.groupBy("first.doc_id").agg(
        collect_set("first.line_number").alias("wanted")
    )
    joined = join_by_id(docs, store(lookup)).select(
        "wanted", split("text", "\n").alias("lines")
    )
    return (
        joined.select("lines", explode("wanted").alias("line_number"))
        .select(normalize_text(col("lines")[col("line_number")]).alias("wording"))
        .select(xxhash64("wording").alias("line"), "wording")
    )


def _generate_candidate_pairs(
    queries: DataFrame, members: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return distinct candidate pairs that share a bucket but belong to different groups.

    Each query row is replicated to every tile of its bucket.
    """
    member_tile = pmod("line", "tiles").alias("tile")
    pairs = queries.select(
        "bucket", _line_struct("x"), _explode_range("tiles").alias("tile")
    ).join(members.select("bucket", _line_struct("y"), member_tile), ["bucket", "tile"])
    ordered_pair = [least("x", "y").alias("x"), greatest("x", "y").alias("y")]
    return pairs.where(_is_candidate_pair(matching)).select(*ordered_pair).distinct()


def _link_large_buckets(
    unresolved: DataFrame, wordings: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Find edges between groups in large buckets without materialising or shuffling pairs.

    Lines outside a bucket's largest component are the queries. Each query tile is joined with each
    tile of the bucket's lines, text included, so pairs are verified in the same stage. A pair is
    skipped if its lines also share a bucket that sorts earlier.
    """
    large_buckets = unresolved.where("is_crowd AND line != pivot")
    # Sort keys before blocks, since lines that share a key are compared regardless of fingerprints.
    order = struct((col("bucket") >= 0).alias("is_block"), "is_crowd", "bucket")
    by_line = unresolved.groupBy("line").agg(
        sort_array(collect_list(order)).alias("turns")
    )
    by_line = by_line.where(array_contains("turns.is_crowd", True))
    texts = by_line.select("line", col("turns.bucket").alias("turns")).join(
        wordings, "line"
    )
    large_buckets = lookup_join(large_buckets, store(texts), ["line"]).withColumns(
        {
            "turns": expr("slice(turns, 1, int(array_position(turns, bucket)) - 1)"),
            "seeks": col("group") != col("largest"),
            "seeker_tiles": ceil(col("outsiders") / matching.tile_rows),
        }
    )
    join_keys = ["bucket", "seeker_tile", "tile"]

    def partition_by_tile(df: DataFrame, side: str, *tiles: Column) -> DataFrame:
        df = df.select(
            "bucket", *tiles, _line_struct(side), "wording", "turns", "seeks"
        )
        df = df.toDF(
            *join_keys, side, f"text_{side}", f"earlier_{side}", f"{side}_seeks"
        )
        return df.repartition(get_target_parallelism(df.sparkSession), *join_keys).hint(
            "merge"
        )

    queries = partition_by_tile(
        large_buckets.where("seeks"),
        "x",
        pmod("line", "seeker_tiles"),
        _explode_range("tiles"),
    )
    members = partition_by_tile(
        large_buckets, "y", _explode_range("seeker_tiles"), pmod("line", "tiles")
    )
    is_new = expr(
        "(x.line < y.line OR NOT y_seeks) AND NOT arrays_overlap(earlier_x, earlier_y)"
    )
    pairs = queries.join(members, join_keys).where(
        _is_candidate_pair(matching) & is_new
    )
    return _links(pairs, matching.min_similarity)


def _line_struct(name: str) -> Column:
    return struct("line", "group", "chars", "simhash").alias(name)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _is_candidate_pair(matching: LineMatchConfig) -> Column:
    hamming_distance = sum(
        bit_count(col("x.simhash")[n].bitwiseXOR(col("y.simhash")[n]))
        for n in range(matching.blocks)
    )
    hamming_ok = (
        hamming_distance <= matching.max_bit_share * matching.blocks * BLOCK_BITS
    )
    is_key = col("bucket") < 0
    length_ok = F.abs(col("x.chars") - col("y.chars")) <= _pair_edit_budget(
        matching.min_similarity
    )
    return (col("x.group") != col("y.group")) & (is_key | hamming_ok) & length_ok


def _pair_edit_budget(min_similarity: float) -> Column:
    return edit_budget(greatest("x.chars", "y.chars"), min_similarity)


def _verified(
    pairs: DataFrame, wordings: DataFrame, min_similarity: float
) -> DataFrame:
    """Verify candidate pairs by edit distance and return edges between the matching groups."""
    tasks = max(
        pairs.sparkSession.sparkContext.defaultParallelism, pairs.count() // _TASK_PAIRS
    )
    for side in ("x", "y"):
        texts = wordings.withColumnRenamed("wording", f"text_{side}")
        pairs = lookup_join(
            pairs.withColumn("line", col(f"{side}.line")), texts, ["line"]
        )
    # Repartition explicitly because pairs are small in bytes but expensive to verify.
    return _links(pairs.repartition(tasks, "x.line", "y.line"), min_similarity)


def _links(pairs: DataFrame, min_similarity: float) -> DataFrame:
    edge = array(struct(col("x.group").alias("a"), col("y.group").alias("b")))
    # Avoid a filter, which Spark would push below a repartition or merge with cheaper predicates.
    return pairs.select(inline(when(_is_similar(min_similarity), edge)))


def _is_similar(min_similarity: float) -> Column:
    """Check whether two texts are within their edit budget.

    The common prefix and suffix do not affect edit distance, so they are stripped first.
    """
    budget = _pair_edit_budget(min_similarity)
    stripped = _strip_common_affix(col("text_x"), col("text_y"), at_start=True)
    stripped = _evaluate_once(
        stripped, lambda texts: _strip_common_affix(texts[0], texts[1], at_start=False)
    )
    return _evaluate_once(
        stripped, lambda texts: _is_within_edit_budget(texts[0], texts[1], budget)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _strip_common_affix(left: Column, right: Column, at_start: bool) -> Column:
    """Strip the longest common prefix or suffix from both texts, using binary search."""
    take_affix, take_rest = (F.left, F.right) if at_start else (F.right, F.left)
    has_affix = startswith if at_start else endswith

    def extend_affix(affix_len: Column, power: Column) -> Column:
        next_len = least(
            affix_len + call_function("shiftleft", lit(1), power), length(left)
        )
        return when(has_affix(right, take_affix(left, next_len)), next_len).otherwise(
            affix_len
        )

    def strip_affix(affix_len: Column) -> Column:
        return array(
            *[take_rest(text, length(text) - affix_len) for text in (left, right)]
        )

    powers = sequence(log2(length(left) + 1).cast("int"), lit(0))
    return aggregate(powers, lit(0), extend_affix, strip_affix)


def _is_within_edit_budget(left: Column, right: Column, budget: Column) -> Column:
    """Check whether the edit distance is at most ``budget``.

    The exact distance is computed only when the upper and lower bounds are inconclusive.
    """
    texts = left, right
    min_len, max_len = (func(*map(length, texts)) for func in (least, greatest))

    def is_within_budget(*parts: Column) -> Column:
        return call_function("levenshtein", *parts, budget) >= 0

    # Trimming the same number of characters from the same end never increases the distance.
    trim = max_len - ceil((budget + 1) * _END_CHARS_PER_EDIT).cast("int")
    prefixes, suffixes = (
        [take(t, length(t) - trim) for t in texts] for take in (F.left, F.right)
    )
    is_near = (_wordwise_distance(*texts) <= budget) | (
        _chunkwise_distance(*texts) <= budget
    )
    # Checks run from cheapest to most expensive and short-circuit on the first conclusive one.
    return (
        when(max_len <= budget, True)
        .when(max_len - min_len > budget, False)
        .when(_has_probe_match(*texts) & is_near, True)
        .when(max_len - _count_shared_chars(*texts, budget) > budget, False)
        .when(
            (trim > 0) & ~(is_within_budget(*prefixes) & is_within_budget(*suffixes)),
            False,
        )
        .otherwise(is_within_budget(*texts))
    )


def _has_probe_match(left: Column, right: Column) -> Column:
    """Check whether any of a few substrings sampled from ``left`` occurs in ``right``.

    Used to decide whether the upper bounds are worth computing.
    """
    starts = [
        (length(left) * fraction).cast("int") for fraction in (0.2, 0.4, 0.6, 0.8)
    ]
    matches = [
        contains(right, substr(left, start, lit(_PROBE_CHARS))) for start in starts
    ]
    return reduce(or_, matches)


def _count_shared_chars(left: Column, right: Column, budget: Column) -> Column:
    """Count the characters common to both texts, ignoring order.

    Each unmatched character costs an edit. Returns null when counting is not worth the cost.
    """

    def add_char_count(acc: Column, char: Column) -> Column:
        counts = [length(text) - length(replace(text, char)) for text in (left, right)]
        return acc + least(*counts)

    def count_if_cheap(distinct_chars: Column) -> Column:
        is_cheap = size(distinct_chars) * _EDITS_PER_LETTER <= budget
        return when(is_cheap, aggregate(distinct_chars, lit(0), add_char_count))

    return when(
        budget >= _COUNTED_BUDGET,
        _evaluate_once(array_distinct(split(left, "")), count_if_cheap),
    )


def _wordwise_distance(left: Column, right: Column) -> Column:
    """Return an upper bound on edit distance: the cost of replacing mismatched words by position."""

    def replacement_cost(left_word: Column, right_word: Column) -> Column:
        cost = greatest(length(left_word), length(right_word)) + 1
        return when(left_word == right_word, 0).otherwise(cost)

    costs = zip_with(split(left, " "), split(right, " "), replacement_cost)
    return aggregate(costs, lit(0), lambda acc, x: acc + x)


def _chunk_length(text: Column) -> Column:
    return (2 * sqrt(length(text))).cast("int")


def _align_chunk_boundaries(left: Column, right: Column) -> Column:
    """Estimate where each chunk of ``left`` starts in ``right``.

    Returns the sorted start positions followed by the exclusive end position of ``right``.
    """
    chunk_len = _chunk_length(left)

    def locate_chunk(start: Column) -> Column:
        expected = ((start - 1) / length(left) * length(right)).cast("int") + 1
        search_start = greatest(expected - chunk_len, lit(1))
        match_pos = position(
            substr(left, start, lit(_PROBE_CHARS)), right, search_start
        )
        return when(start == 1, 1).otherwise(coalesce(nullifzero(match_pos), expected))

    starts = transform(sequence(lit(1), length(left), chunk_len), locate_chunk)
    return array_append(sort_array(starts), length(right) + 1)


def _chunkwise_distance(left: Column, right: Column) -> Column:
    """Sum the per-chunk edit distances, which gives an upper bound for any chunk boundaries."""
    chunk_len = _chunk_length(left)

    def sum_distances(boundaries: Column) -> Column:
        def add_chunk_distance(acc: Column, number: Column) -> Column:
            chunk = substr(left, number * chunk_len + 1, chunk_len)
            other = substr(
                right, boundaries[number], boundaries[number + 1] - boundaries[number]
            )
            return acc + when(chunk == other, 0).otherwise(levenshtein(chunk, other))

        return aggregate(
            sequence(lit(0), size(boundaries) - 2), lit(0), add_chunk_distance
        )

    return _evaluate_once(_align_chunk_boundaries(left, right), sum_distances)
