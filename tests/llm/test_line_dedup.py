"""Test fuzzy line deduplication against reference fingerprints and pairwise edit distances."""

import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    raise_error,
    sort_array,
    when,
)

from ampcast.llm import line_dedup
from ampcast.llm.line_dedup import LineMatchConfig, dedup_lines, compute_fingerprints
from ampcast.llm.tables import normalize_text, extract_words
from ampcast.runtime.session import create_small_dataframe
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    components,
    documents,
    make_documents_with_edge_cases,
)


def normalised(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    code_points = np.array([ord(c) for c in right])
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, 1):
        row = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def simhashes(line, blocks):
    """Return the SimHash of a normalised line as a (blocks, bits) matrix."""
    bit_sums = np.zeros((blocks * line_dedup.SUMS_PER_BLOCK, line_dedup.LANES), int)
    shifts = np.arange(len(bit_sums))[:, None] % 10 + 10 * np.arange(line_dedup.LANES)
    seeds = [
        xxhash.xxh64_intdigest(np.int32(n // 10 * 10), 42) for n in range(len(bit_sums))
    ]
    words = dict(enumerate(line.encode().split()))
    for position, word in words.items():
        feature = xxhash.xxh64_intdigest(word, 42)
        for period in range(1, line_dedup.MAX_PERIOD + 1):
            if word == words.get(position - period) == words.get(position - 2 * period):
                feature = xxhash.xxh64_intdigest(np.int64(position // period), feature)
                break
        hashes = np.array(
            [[xxhash.xxh64_intdigest(np.uint64(feature), s)] for s in seeds], "u8"
        )
        signs = 2 * (hashes >> shifts.astype("u8") & 1).astype(int) - 1
        bit_sums += signs * min(len(word) // 2 or 1, line_dedup.MAX_WEIGHT)
    return (bit_sums > 0).reshape(blocks, -1)


def expected_texts(texts, matching):
    first_seen = {}
    for doc_id in sorted(texts):
        for line_number, line in enumerate((texts[doc_id] or "").split("\n")):
            first_seen.setdefault(normalised(line), (doc_id, line_number))

    def is_similar(a, b):
        max_edits = (1 - matching.min_similarity) * max(len(a), len(b)) + 1e-9
        return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits

    links = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_similar(a, b)
    ]
    representatives = set(components(first_seen.values(), links).values())

    def drop_duplicate_lines(doc_id, text):
        lines = enumerate(text.split("\n"))
        return "\n".join(
            x for n, x in lines if (doc_id, n) in representatives or not normalised(x)
        )

    return {
        doc_id: text and drop_duplicate_lines(doc_id, text)
        for doc_id, text in texts.items()
    }, links


@pytest.mark.parametrize(
    "matching", [LineMatchConfig(), LineMatchConfig(0.97, blocks=6, tile_rows=4)]
)
def test_dedup_lines_matches_brute_force(spark, matching):
    text_gen = TextGenerator(1)
    base_lines = [text_gen(n_words) for n_words in (3, 12, 30, 30, 60, 60, 300)]
    lines = [
        text_gen.mistyped(base, n_edits % 5)
        for base in base_lines
        for n_edits in range(10)
    ]
    lines += [text_gen.reworded(base_lines[4], 1) for _ in range(30)] + [
        text_gen(8) for _ in range(40)
    ]
    lines += [
        " ".join(reversed(base_lines[2].split())),
        base_lines[1].upper() + "!",
        "",
        "---",
        "---",
    ]
    lines += [
        f"{text_gen(40)}{' ha ho' * 90}",
        f"{base_lines[3]}{' ha ho' * 90}",
        base_lines[3] + " ha ho" * 89,
    ]
    text_gen.rng.shuffle(lines)
    docs, texts = make_documents_with_edge_cases(
        spark, ["\n".join(lines[n::20]) for n in range(20)]
    )
    expected, links = expected_texts(texts, matching)
    rows = collect_by_id(dedup_lines(docs, matching))
    assert len(links) > 100
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == expected
    assert [(rows[n]["n_lines"], rows[n]["n_removed"]) for n in (-1, -2)] == [
        (0, 0),
        (1, 0),
    ]


def test_recall_is_at_least_90_percent_for_each_edit_type(spark):
    text_gen = TextGenerator(4)
    # Synthetic edits: word substitutions, typos and insertions.
    edit_cases = [
        (4, lambda line: text_gen.mistyped(line, 2)),
        (10, lambda line: text_gen.reworded(line, 1)),
        (25, lambda line: text_gen.reworded(line, 2)),
        (25, lambda line: f"{text_gen(4)} {line}"),
        (50, lambda line: text_gen.mistyped(line, 8)),
        (100, lambda line: text_gen.reworded(line, 8)),
    ]
    pairs = [
        (line := text_gen(n_words), edit(line))
        for n_words, edit in edit_cases
        for _ in range(60)
    ]
    rows = collect_by_id(
        dedup_lines(documents(spark, ["\n".join(pair) for pair in pairs]))
    )
    similar = np.array(
        [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    )
    removed = np.array([rows[n]["n_removed"] for n in range(len(pairs))])
    assert similar.mean() > 0.9 and not removed[~similar].any()
    recalls = removed.reshape(-1, 60).sum(axis=1) / similar.reshape(-1, 60).sum(axis=1)
    assert recalls.min() >= 0.9, recalls


def test_candidate_pairs_are_aligned_at_most_once(spark, monkeypatch):
    text_gen = TextGenerator(6)
    original_band_keys = line_dedup.band_keys
    original_verified = line_dedup._verified
    aligned_pairs = []
    lines = [text_gen(40) for _ in range(20)]
    # Synthetic edits, plus two fake bands where unrelated lines collide, as in a large corpus.
    lines += [text_gen.reworded(line, 1) for line in lines[:5]]
    colliding_bands = {
        "band_0": lit(-1).cast("long"),
        "band_1": -2 - pmod("line", lit(2)),
    }

    def spy_verified(pairs, *args):
        aligned_pairs.extend(map(tuple, pairs.select("x.line", "y.line").collect()))
        return original_verified(pairs, *args)

    monkeypatch.setattr(
        line_dedup,
        "band_keys",
        lambda *args: original_band_keys(*args).withColumns(colliding_bands),
    )
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    rows = collect_by_id(dedup_lines(documents(spark, lines)))
    assert [rows[n]["n_removed"] for n in range(25)] == [0] * 20 + [1] * 5
    assert len(aligned_pairs) == len(set(aligned_pairs)) > 100


def test_oversized_bucket_is_fully_compared_without_materialising_all_pairs(
    spark, monkeypatch
):
    text_gen = TextGenerator(7)
    original_verified = line_dedup._verified
    pair_counts = []
    lines = [text_gen(30)[:120] for _ in range(90)]
    # The edits and bands are synthetic: every line has the same two band keys and no others.
    texts = dict(
        enumerate(lines + [text_gen.mistyped(line, 16) for line in lines[:30]])
    )

    def fake_band_keys(lines, *_):
        return lines.selectExpr("line", "-1L AS band_0", "-2L AS band_1")

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "band_keys", fake_band_keys)
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    expected, links = expected_texts(texts, matching := LineMatchConfig(tile_rows=25))
    rows = collect_by_id(dedup_lines(documents(spark, texts), matching))
    assert len(links) == 30
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == expected
    assert sum(pair_counts) < 2 * len(texts)


def test_single_pair_buckets_collapse_to_one_key_and_one_block(spark):
    entries = [(line, bucket) for line in (7, 8) for bucket in range(-5, 3)] + [
        (9, -5),
        (9, -9),
    ]
    shared = line_dedup._filter_shared_entries(
        create_small_dataframe(spark, entries, "line long, bucket long")
    ).distinct()
    buckets = (
        shared.groupBy("bucket", "pivot")
        .agg(sort_array(collect_list("line")))
        .collect()
    )
    assert sorted((bucket < 0, pivot, lines) for bucket, pivot, lines in buckets) == [
        (False, 7, [7, 8]),
        (True, 7, [7, 8]),
        (True, 7, [7, 8, 9]),
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 0.95])
def test_bounds_agree_with_full_edit_distance_for_prefix_and_suffix_edits(
    spark, min_similarity
):
    text_gen, rows = TextGenerator(8), []
    for length in range(2, 200):
        line = text_gen(60)[:length]
        # Synthetic edits: one contiguous run, with a length close to the maximum edit distance.
        n_edits = int(length * (1 - min_similarity)) + length % 3
        filler = "é" * text_gen.rng.randint(1, n_edits + 1)
        for edited in (
            filler + line[n_edits:],
            line[: length - n_edits] + filler,
            line[n_edits // 2 :] + filler,
        ):
            max_edits = (1 - min_similarity) * max(length, len(edited)) + 1e-9
            char_counts = [{"chars": len(text)} for text in (line, edited)]
            rows.append(
                (
                    *char_counts,
                    line,
                    edited,
                    bool(edit_distance(line, edited) <= max_edits),
                )
            )
    schema = "x struct<chars long>, y struct<chars long>, text_x string, text_y string, ok boolean"
    result_df = create_small_dataframe(spark, rows, schema).select(
        "ok", line_dedup._is_similar(min_similarity)
    )
    assert set(map(tuple, result_df.collect())) == {(False, False), (True, True)}


def evaluate_pairs(spark, pairs, min_similarity=0.8):
    rows = [({"chars": len(a)}, {"chars": len(b)}, a, b) for a, b in pairs]
    schema = "x struct<chars long>, y struct<chars long>, text_x string, text_y string"
    result_df = create_small_dataframe(spark, rows, schema).select(
        line_dedup._is_similar(min_similarity)
    )
    return [is_similar for (is_similar,) in result_df.collect()]


@pytest.fixture
def never_aligned(monkeypatch):
    """Return a function that makes ``levenshtein`` fail on text containing a given substring."""
    original_call_function = call_function

    def fail_on_substring(substring):
        def guarded_call_function(name, first_arg, *args):
            if name == "levenshtein":
                first_arg = col(first_arg) if isinstance(first_arg, str) else first_arg
                first_arg = when(
                    first_arg.contains(substring), raise_error("aligned")
                ).otherwise(first_arg)
            return original_call_function(name, first_arg, *args)

        monkeypatch.setattr(F, "call_function", guarded_call_function)

    return fail_on_substring


def test_alignment_skips_common_prefix_and_suffix(spark, never_aligned):
    text_gen = TextGenerator(9)
    passage = " 0 ".join(text_gen(30).split())
    templates = [f"{passage} {{}}", f"{{}} {passage}", f"{passage} {{}} {passage}"]
    pairs = [
        [template.format(text_gen(n)) for _ in "xy"]
        for template in templates
        for n in range(1, 50)
    ]
    expected = [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    never_aligned("0")
    assert evaluate_pairs(spark, pairs) == expected
    assert 30 < sum(expected) < 120


def test_character_count_filter_rejects_long_lines_without_alignment(
    spark, never_aligned
):
    never_aligned(" ")
    assert evaluate_pairs(
        spark, [("la " * 900 + "dum " * 900, "la " * 950 + "déé " * 850)]
    ) == [False]


def test_character_count_filter_allows_up_to_max_edit_distance(spark):
    line = TextGenerator(10)(600)[:3000].replace("e", "𠀁")
    # Synthetic edits: replace every fifth character with one that is absent from the line.
    edited = "".join(f"{line[n : n + 4]}𠀀" for n in range(0, 3000, 5))
    pairs = [
        (line, edited),
        (edited, line),
        (line, "é" + edited[1:]),
        ("é" + edited[1:], line),
    ]
    assert evaluate_pairs(spark, pairs) == [True, True, False, False]


def test_common_prefix_and_suffix_can_overlap_or_span_entire_line(spark):
    lines = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("a𠀀", repeat=length)
    ]
    pairs = list(product(lines, repeat=2))
    expected = [2 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    assert evaluate_pairs(spark, pairs, 0.5) == expected


def test_normalize_text_joins_words_with_single_spaces(spark):
    texts = [
        ["".join(chars)]
        for n in range(5)
        for chars in product("Aİ7𠀀\u0301 \t_😀", repeat=n)
    ]
    text_col = col("text")
    is_mismatch = normalize_text(text_col) != array_join(extract_words(text_col), " ")
    assert (
        create_small_dataframe(spark, texts, "text string").where(is_mismatch).collect()
        == []
    )


def test_finds_all_similar_short_lines(spark):
    text_gen = TextGenerator(5)
    base_lines = [text_gen(5)[: 4 + n % 9] for n in range(60)]
    texts = [
        "\n".join(text_gen.mistyped(base, n_edits) for n_edits in range(3))
        for base in base_lines
    ]
    texts = dict(enumerate([*texts, "日本語のテキスト\n日本のテキスト"]))
    expected, links = expected_texts(texts, LineMatchConfig())
    rows = collect_by_id(dedup_lines(documents(spark, texts)))
    assert len(links) > 50
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == expected


def test_handles_heavily_repeated_and_very_long_lines(spark, slice_rows):
    slice_rows(4)
    text_gen = TextGenerator(2)
    long_line = text_gen(8000)
    texts = [
        "Menu\n" * 300 + long_line,
        "menu\n" + text_gen.mistyped(long_line, 30),
        "x" * 300_000,
    ]
    rows = collect_by_id(dedup_lines(documents(spark, texts)))
    assert [rows[n]["text"] for n in range(3)] == ["Menu\n" + long_line, "", texts[2]]
    assert [rows[n]["n_removed"] for n in range(3)] == [299, 2, 0]


def test_fingerprint_hamming_distances_match_reference_simhash(spark):
    text_gen = TextGenerator(3)
    lines = [
        line := text_gen(127),
        text_gen.reworded(line, 20),
        "lengthiest " * 127,
        text_gen(3000),
    ]
    rows = collect_by_id(compute_fingerprints(documents(spark, lines), blocks=3))
    for a, b in combinations(range(4), 2):
        distances = [
            (x ^ y).bit_count() for x, y in zip(rows[a]["simhash"], rows[b]["simhash"])
        ]
        assert distances == list(
            (simhashes(lines[a], 3) != simhashes(lines[b], 3)).sum(axis=1)
        )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
