"""Test the Jaccard similarity join against an all-pairs comparison of shingle sets."""

import logging
from itertools import combinations

import pytest

from ampcast.llm.jaccard_join import JaccardSearchConfig, near_duplicates
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    expected_similarity_classes,
    make_documents_with_edge_cases,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force(texts):
    shingle_sets = {
        n: doc_shingles for n, text in texts.items() if (doc_shingles := shingles(text))
    }
    pairs = combinations(shingle_sets.items(), 2)
    return expected_similarity_classes(
        texts, [(m, n) for (m, a), (n, b) in pairs if is_similar(a, b)]
    )


def is_similar(a, b):
    return 9 * len(a & b) >= 4 * (len(a) + len(b))


def found(docs, search=JaccardSearchConfig()):
    rows = collect_by_id(near_duplicates(docs, search))
    return {
        n: (row["n_links"], row["component_id"], row["kept"]) for n, row in rows.items()
    }


@pytest.mark.parametrize(
    "search", [JaccardSearchConfig(), JaccardSearchConfig(block_rows=8)]
)
def test_finds_each_link_once_regardless_of_block_size(spark, search):
    text_gen = TextGenerator(1)
    base_texts = [text_gen(150) for _ in range(12)]
    shared_prefix = text_gen(100)
    long_text = text_gen(90_000)
    texts = [
        text_gen.reworded(base, n_edits)
        for base in base_texts
        for n_edits in (0, 0, 1, 2, 3, 4, 8)
    ]
    texts += [text_gen.reworded(base_texts[0], n % 3) for n in range(60)]
    texts += [f"{shared_prefix} {text_gen(n)}" for n in range(5, 45)] + [
        long_text,
        text_gen.reworded(long_text, 500),
    ]
    texts += [
        base_texts[1].upper().replace(" ", " \n "),
        "too short",
        "Too short ",
        "",
        None,
    ]
    text_gen.rng.shuffle(texts)
    docs, texts = make_documents_with_edge_cases(spark, texts)
    assert found(docs, search) == brute_force(texts)


def make_threshold_texts(count):
    """Build text pairs sharing 80 of 100 shingles, each followed by a text sharing 79 of 100."""
    text_gen = TextGenerator(2)
    word_lists = [text_gen(104).split() for _ in range(count)]
    return [
        " ".join(part)
        for words in word_lists
        for part in (words, words[:84], words[21:])
    ]


def test_threshold_is_inclusive(spark):
    texts = dict(enumerate(make_threshold_texts(100)))
    assert found(documents(spark, texts)) == brute_force(texts)


def test_shortens_prefixes_until_measured_recall_meets_target(spark, caplog):
    class OverestimatedRecallConfig(JaccardSearchConfig):
        def expected_recall(self, depth):
            return 1.0

    text_gen = TextGenerator(3)
    base = text_gen(300)
    texts = {n: text_gen.reworded(base, 3) for n in range(40)}
    with caplog.at_level(logging.INFO, "ampcast.llm.jaccard_join"):
        rows = found(
            documents(spark, texts), OverestimatedRecallConfig(trees=8, recall=0.93)
        )
    recalls = [
        record.args[1] for record in caplog.records if record.name.endswith("join")
    ]
    assert recalls[0] < 0.93 <= recalls[-1]
    assert sum(row[0] for row in rows.values()) >= 0.93 * 40 * 39


def test_empty_input(spark):
    assert found(documents(spark, [])) == {}
