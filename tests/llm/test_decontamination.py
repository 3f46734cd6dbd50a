"""Test benchmark search against unfiltered, unbanded alignment of all excerpt-text pairs."""

import re

import numpy as np
import pytest

from ampcast.llm.decontamination import (
    PassageSearchConfig,
    find_passages,
    flag_contaminated,
)
from ampcast.runtime.session import create_small_dataframe
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    make_documents_with_edge_cases,
)


def normalise_text(text):
    return "".join(f"{word} " for word in re.findall(r"[^\W_]+", (text or "").lower()))


def min_substring_edit_distances(pattern, texts):
    """Return the minimum substring edit distance to ``pattern`` per row of a code point matrix."""
    offsets = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), texts.shape[1] + 1), int)
    for i, char in enumerate(pattern, 1):
        row[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != ord(char)))
        row[:, 0] = i
        row = np.minimum.accumulate(row - offsets, axis=1) + offsets
    return row.min(axis=1)


def brute_force(texts, items, search):
    code_points = np.array([normalise_text(t) for t in texts.values()])[:, None].view(
        np.uint32
    )
    matches = {}
    for item_id, item in enumerate(normalise_text(item).strip() for item in items):
        for start, stop in search.excerpts(len(item)):
            for doc_id, distance in zip(
                texts, min_substring_edit_distances(item[start:stop], code_points)
            ):
                if distance <= (stop - start) * search.max_error_rate + 1e-9:
                    matches.setdefault((doc_id, item_id), []).append(distance)
    return {
        pair: (len(distances), min(distances)) for pair, distances in matches.items()
    }


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    "search",
    [
        PassageSearchConfig(),
        PassageSearchConfig(0.25, excerpt_chars=150, shard_chars=300),
    ],
)
def test_filtered_banded_search_matches_brute_force(spark, search):
    text_gen = TextGenerator(1)
    items = [text_gen(n_words) for n_words in (2, 4, 5, 8, 12, 20, 45)] + [
        "ab" * 30,
        "日本語のテキスト" * 5,
    ]
    texts = [
        f"{text_gen(n % 3 * 4)} {text_gen.mistyped(item, len(item) * n // 30)} {text_gen(n % 2 * 9)}"
        for item in items
        for n in range(12)
    ]
    docs, texts = make_documents_with_edge_cases(
        spark, [*texts, items[5][:60], items[5][60:], items[6][70:180]]
    )
    rows = find_passages(
        docs, make_benchmark(spark, enumerate(items)), search
    ).collect()
    expected = brute_force(texts, items, search)
    assert 30 < len(expected) < len(texts) - 20
    assert {(r.doc_id, r.item_id): (r.n_excerpts, r.edits) for r in rows} == expected


def test_locates_passage_in_long_text_ignoring_case(spark):
    text_gen = TextGenerator(2)
    item = text_gen(40)
    reformatted_item = item.upper().replace(" ", ",\n ")
    texts = [
        f"Ünï… {text_gen(200_000)} {reformatted_item} {text_gen(9)}",
        text_gen(300),
        "a" * 50_000,
        None,
    ]
    items = [(7, item), (7, item), (8, None), (9, ""), (None, "a" * 100)]
    rows = collect_by_id(
        flag_contaminated(documents(spark, texts), make_benchmark(spark, items))
    )
    assert [rows[n]["contaminated"] for n in range(4)] == [True, False, True, False]
    [passage] = rows[0]["passages"]
    assert (passage["item_id"], texts[0][passage["start"] : passage["stop"]]) == (
        7,
        reformatted_item,
    )


def test_benchmark_is_not_fetched_to_driver_or_broadcast(spark, monkeypatch):
    text_gen = TextGenerator(3)
    items = [text_gen(n_words) for n_words in (8, 8, 8, 10, 12, 20, 200)]
    docs = documents(spark, items)
    benchmark = make_benchmark(spark, enumerate(items))

    def fail_if_called(*args, **kwargs):
        raise AssertionError("The items must stay on the executors.")

    with monkeypatch.context() as patcher:
        patcher.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
        for method_name in ("toLocalIterator", "toArrow", "toPandas"):
            patcher.setattr(type(benchmark), method_name, fail_if_called)
        passages = find_passages(docs, benchmark, PassageSearchConfig(shard_chars=120))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in passages.collect()) == [
        (n, n, 0) for n in range(len(items))
    ]


def test_empty_benchmark_or_documents(spark):
    assert (
        not flag_contaminated(documents(spark, ["a"]), make_benchmark(spark, []))
        .first()
        .n_items
    )
    assert flag_contaminated(
        documents(spark, []), make_benchmark(spark, [(1, "a" * 30)])
    ).isEmpty()
