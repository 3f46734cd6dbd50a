"""Licence detection using the Dice coefficient of word bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ampcast.llm.license_templates import TEMPLATES
from ampcast.llm.tables import join_by_id, store, select_texts, extract_words

MIN_DICE = 0.8
# Limits the size of the broadcast template bigrams. The full SPDX list fits several times over.
MAX_TEMPLATE_CHARS = 16_000_000
# Matches "Copyright (c) 2020 Holder" to the end of the sentence or line. This is not licence text.
COPYRIGHT_STATEMENT = (
    r"(?i)(copyright|©|\(c\))( |©|\(c\)){0,6}(19|20)[0-9]{2}[^.\n]{0,120}"
)
PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
# Prevents rounding error from pruning a template that is exactly at a size bound.
_TOLERANCE = 1e-9
# Runs get the highest passage id so that all other passages take precedence in a tie.
_RUN_PASSAGE_ID = 2**31 - 1
# For long texts, runs are computed _CHUNK_LINES start lines at a time and are joined to each other
# on blocks of _BLOCK_WORDS words.
_CHUNK_LINES = 32
_BLOCK_WORDS = 128


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect the licences whose text appears in each document.

    Templates are compared with the full text, each paragraph, each line and each run of consecutive
    lines. This finds standalone licence files, headers, embedded licences and one-line notices.
    Passages and templates are normalised by removing copyright statements, case and punctuation,
    then converted to sets of word bigrams. A passage matches the template with the highest Dice
    coefficient, provided that it is at least ``min_dice``. Part of one licence can resemble another,
    so a run is discarded if more than half of its words fall within a higher-scoring run. Runs are
    searched only in texts that contain enough of a template's bigrams.

    Ties are broken by licence name, then by scope in the order listed below. Null, empty and
    one-word texts never match. Irregular ids are handled by
    :func:`~ampcast.llm.tables.deduplicate_by_id`. Extra columns are ignored, and empty input
    returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        templates: Pairs of licence name and template text. A licence may have several templates.
        min_dice: Minimum Dice coefficient for a match, in the range (0, 1].

    Returns:
        One row per document with ``doc_id``; the best match's ``license``, ``dice`` and ``scope``
        (``text``, ``paragraph``, ``line`` or ``run``), all null if there is no match; and
        ``licenses``, a sorted array of all detected licences.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    if sum(len(name) + len(text) for name, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan with at most {MAX_TEMPLATE_CHARS} template characters at a time."
        )
    docs = select_texts(docs)
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates)
    overlaps = store(_count_shared_bigrams(docs, template_bigrams, min_dice))
    candidates = store(_find_candidate_templates(overlaps, min_dice))
    runs = store(
        _match_runs(
            _build_run_starts(join_by_id(docs, candidates)), template_bigrams, min_dice
        )
    )
    matches = (
        overlaps.select(
            "doc_id", "license", _dice_coefficient(col("shared")), "passage", "scope"
        )
        .where(col("dice") >= min_dice)
        .union(
            _suppress_overlapping_runs(runs).select(
                "*", lit(_RUN_PASSAGE_ID), lit("run")
            )
        )
    )
    sort_key = struct(-col("dice"), "license", "passage", "scope", "dice")
    doc_matches = (
        matches.groupBy(
            "doc_id", "passage", when(col("scope") == "run", col("license"))
        )
        .agg(F.min(sort_key).alias("match"))
        .groupBy("doc_id")
        .agg(
            F.min("match").alias("best"), collect_set("match.license").alias("licenses")
        )
    )
    licenses = sort_array(coalesce("licenses", array())).alias("licenses")
    all_docs = docs.select("doc_id").join(doc_matches, "doc_id", "left")
    return all_docs.select(
        "doc_id", "best.license", "best.dice", "best.scope", licenses
    )


def _dice_coefficient(num_shared: Column) -> Column:
    return (2 * num_shared / (col("size") + col("template_size"))).alias("dice")


def _can_reach_min_dice(num_shared: Column, size: Column, min_dice: float) -> Column:
    """Check whether a subset of ``num_shared`` out of ``size`` bigrams would match the full set."""
    return 2 * num_shared >= (min_dice - _TOLERANCE) * (num_shared + size)


def _count_shared_bigrams(
    docs: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    """Count ``shared`` bigrams per passage and template, pruning pairs that cannot match."""
    size = col("size")
    template_size = col("template_size")
    inverted_index = template_bigrams.withColumn(
        "template_bigram", explode("wording")
    ).drop("wording")
    # A full text that is too long to match a template may still contain a matching run.
    could_match = _can_reach_min_dice(template_size, size, min_dice) | (
        col("passage") == 0
    )
    could_match &= _can_reach_min_dice(size, template_size, min_dice)
    return (
        _explode_bigrams(_split_passages(docs))
        .join(
            broadcast(inverted_index),
            (col("bigram") == col("template_bigram")) & could_match,
        )
        .groupBy(
            "doc_id", "passage", "scope", "size", "template", "license", "template_size"
        )
        .agg(F.count("*").alias("shared"))
        .where(_can_reach_min_dice(col("shared"), template_size, min_dice))
    )


def _find_candidate_templates(overlaps: DataFrame, min_dice: float) -> DataFrame:
    """Return each document's candidate ``templates`` and the ``max_size`` of a matching run."""
    max_size = ceil(F.max("template_size") * (2 / min_dice - 1))
    return (
        overlaps.where("passage = 0")
        .groupBy("doc_id")
        .agg(
            collect_list("template").alias("templates"),
            least(max_size, F.max("size")).cast("int").alias("max_size"),
        )
    )


def _build_run_starts(docs: DataFrame) -> DataFrame:
    """Return each line's ``start`` word offset and the distinct ``bigrams`` from that offset on.

    Up to ``max_size + 1`` bigrams are listed in order of first occurrence, so every run's bigram set
    is a prefix of the list. For each bigram, ``stops`` holds the exclusive end word offset of the
    line where it first occurs.
    """
    bigrams = col("bigrams")
    words_remaining = col("left")
    max_size = col("max_size")

    def build_lookahead_window(start: Column) -> Column:
        # Try short windows first, since only repetitive text needs a long lookahead.
        slices = [F.slice(bigrams, start + 1, max_size * factor) for factor in (2, 16)]
        valid_slices = [
            when(F.size(array_distinct(part)) > max_size, part) for part in slices
        ]
        window = coalesce(*valid_slices, F.slice(bigrams, start + 1, F.size(bigrams)))
        return struct(start.alias("start"), window.alias("window"))

    def find_line_end(bigram: Column) -> Column:
        second_word_idx = col("start") + array_position("window", bigram).cast("int")
        return second_word_idx + words_remaining[second_word_idx]

    lines = F.filter(_words_by_line(col("text")), lambda words: F.size(words) > 0)
    words_remaining_expr = flatten(
        transform("lines", lambda line: sequence(F.size(line), lit(1)))
    )
    word_indices = sequence(lit(0), F.size(words_remaining) - 1)
    starts = F.filter(
        word_indices, lambda i: (i == 0) | (get(words_remaining, i - 1) == 1)
    )
    chunk_starts = sequence(lit(1), F.size("starts"), lit(_CHUNK_LINES))
    windows = transform(
        F.slice("starts", col("chunk"), _CHUNK_LINES), build_lookahead_window
    )
    return (
        docs.withColumn("lines", lines)
        .withColumn("words", flatten("lines"))
        .withColumns({"bigrams": _hash_bigrams(), "left": words_remaining_expr})
        .withColumn("starts", starts)
        .withColumn("chunk", explode_outer(chunk_starts))
        .select("doc_id", "templates", "max_size", "left", inline_outer(windows))
        .withColumn("bigrams", F.slice(array_distinct("window"), 1, max_size + 1))
        .select(
            "doc_id",
            "templates",
            "start",
            bigrams,
            transform(bigrams, find_line_end).alias("stops"),
        )
    )


def _match_runs(
    run_starts: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    """Return the best ``license`` and ``dice`` per matching run of words ``[start, stop)``."""
    stops, size = col("stops"), col("size")

    def count_shared(bigrams: Column) -> Column:
        return F.size(array_intersect(bigrams, "wording"))

    prefix_lengths = sequence(lit(1), F.size(stops))
    run_sizes = F.filter(
        prefix_lengths, lambda n: ~get(stops, n - 1).eqNullSafe(get(stops, n))
    )
    return (
        run_starts.withColumn("template", explode_outer("templates"))
        .join(broadcast(template_bigrams), "template")
        .where(
            _can_reach_min_dice(
                count_shared(col("bigrams")), col("template_size"), min_dice
            )
        )
        .withColumn("size", explode_outer(run_sizes))
        .select(
            "*",
            stops[size - 1].alias("stop"),
            _dice_coefficient(count_shared(F.slice("bigrams", 1, size))),
        )
        .where(col("dice") >= min_dice)
        .groupBy("doc_id", "start", "stop")
        .agg(F.min(struct(-col("dice"), "license", "dice")).alias("best"))
        .select("doc_id", "start", "stop", "best.license", "best.dice")
    )


def _suppress_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Drop runs mostly covered by a higher-scoring run; return ``doc_id``, ``license``, ``dice``."""
    # A run that covers more than half of another must contain its midpoint, so join on that block.
    runs_by_midpoint = runs.withColumn(
        "block", expr(f"(start + stop) DIV {2 * _BLOCK_WORDS}")
    )
    blocks = expr(f"sequence(start DIV {_BLOCK_WORDS}, stop DIV {_BLOCK_WORDS})")
    runs_by_block = runs.withColumn("block", explode(blocks))
    is_suppressed = expr(
        "x.doc_id = y.doc_id AND x.block = y.block AND y.dice > x.dice"
        " AND 2 * (least(x.stop, y.stop) - greatest(x.start, y.start)) > x.stop - x.start"
    )
    retained_runs = runs_by_midpoint.alias("x").join(
        runs_by_block.alias("y"), is_suppressed, "left_anti"
    )
    return retained_runs.select("doc_id", "license", "dice")


def _split_passages(docs: DataFrame) -> DataFrame:
    """Return ``words`` for the full text, then for each paragraph and line if there are several."""
    nested = col("nested")
    passage_id = col("passage")

    def keep_if_multiple(passages: Column) -> Column:
        return when(F.size(passages) > 1, passages).otherwise(array())

    paragraphs = keep_if_multiple(transform(nested, flatten))
    full_text = array(flatten(flatten(nested)))
    lines = keep_if_multiple(flatten(nested))
    is_paragraph = (passage_id <= col("paragraphs")) & (col("paragraphs") > 1)
    scope = (
        when(passage_id == 0, "text").when(is_paragraph, "paragraph").otherwise("line")
    )
    nested_words = transform(split("text", PARAGRAPH_BREAK), _words_by_line)
    return (
        docs.select("doc_id", nested_words.alias("nested"))
        .select("doc_id", F.size(nested).alias("paragraphs"), "nested")
        .select(
            "*",
            posexplode(concat(full_text, paragraphs, lines)).alias("passage", "words"),
        )
        .select("doc_id", "passage", scope.alias("scope"), "words")
    )


def _words_by_line(text: Column) -> Column:
    def tokenize_line(line: Column) -> Column:
        may_have_year = line.contains("19") | line.contains("20")
        stripped = when(may_have_year, regexp_replace(line, COPYRIGHT_STATEMENT, " "))
        return extract_words(stripped.otherwise(line))

    return transform(split(text, "\n"), tokenize_line)


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = (
        lit([pair[i] for pair in templates]).cast("array<string>") for i in (0, 1)
    )
    template_id = col("id").cast("int")
    template_words = spark.range(len(templates), numPartitions=1).select(
        template_id.alias("template"),
        names[template_id].alias("license"),
        flatten(_words_by_line(texts[template_id])).alias("words"),
    )
    template_bigrams = template_words.select(
        "template", "license", array_distinct(_hash_bigrams()).alias("wording")
    )
    return store(template_bigrams.withColumn("template_size", F.size("wording")))


def _hash_bigrams() -> Column:
    count = greatest(F.size("words") - 1, lit(0))
    return zip_with(
        F.slice("words", 1, count),
        F.slice("words", 2, count),
        lambda a, b: xxhash64(a, b),
    )


def _explode_bigrams(passages: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per distinct hashed ``bigram``, with the count as ``size``."""
    # With a nullable size or an inner explode, Spark would add a filter that recomputes the bigrams.
    return (
        passages.withColumn("bigrams", array_distinct(_hash_bigrams()))
        .withColumn("size", coalesce(F.size("bigrams"), lit(0)))
        .withColumn("bigram", explode_outer("bigrams"))
        .drop("words", "bigrams")
    )
