"""Test suffix arrays against a naive sort, and deduplication against brute-force window counts."""

import hashlib
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampcast.llm import queries
from ampcast.llm.suffix_array import compute_lcp_array, build_suffix_array
from ampcast.llm.suffix_dedup import dedup_substrings
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    make_documents_with_edge_cases,
)


def brute_force(texts, width):
    """Return the removed spans and retained bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        d[n : n + width] for d in encoded.values() for n in range(len(d) - width + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[doc_id] = [
            m.span() for m in re.finditer(b"\1+", removal_mask)
        ], retained_bytes
    return results


def found(docs, *dedup_args):
    rows = collect_by_id(dedup_substrings(docs, *dedup_args))
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["kept"]) for row in rows.values()
    )
    return {
        n: ([tuple(s.values()) for s in row["spans"]], row["kept"])
        for n, row in rows.items()
    }


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\xff", b"aaaaaaaaaaa", b"abaababaabaab"]))
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    suffix_array = build_suffix_array(
        byte_array := np.frombuffer(text, np.uint8), len(text) + 1
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        min(len(commonprefix([text[a:], text[b:]])), 30)
        for a, b in pairwise(suffix_array)
    ]
    assert compute_lcp_array(byte_array, suffix_array, 30).tolist() == expected_lcp


@pytest.mark.parametrize(
    "width, max_variants", [(400, 1024), (400, 2), (13, 3), (1, 1024)]
)
def test_removes_exactly_the_duplicate_windows(spark, width, max_variants):
    text_gen = TextGenerator(1)
    shared_passage = text_gen(150)
    base_text = text_gen(400)
    long_text = text_gen(45_000)
    texts = [f"{text_gen(n)} {shared_passage} {text_gen(50 - n)}" for n in range(30)]
    texts += [text_gen.mistyped(base_text, n % 3) for n in range(20)] + [
        long_text,
        long_text[130_800:131_500],
    ]
    for length in (399, 400, 401):
        substring = text_gen(100)[:length]
        texts += [f"<{substring}>", f"({substring})", chr(length - 350) * length]
    texts += [
        text_gen(20)[:100] * 5 + "é",
        "\0" * 3000,
        "añ😀" * 900,
        shared_passage[:250],
        shared_passage[250:500],
    ]
    docs, texts = make_documents_with_edge_cases(spark, texts)
    assert found(docs, width, max_variants) == brute_force(texts, width)


def test_corpus_digests_match_brute_force(spark, data_root):
    texts = (
        pd.read_parquet(data_root / "sf0.001" / "documents.parquet")
        .set_index("doc_id")
        .text
    )
    rows = collect_by_id(queries.repeated_passages(spark, str(data_root / "sf0.001")))
    assert {n: (row["n_spans"], row["kept_sha256"]) for n, row in rows.items()} == {
        n: (len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for n, (spans, retained_bytes) in brute_force(texts.to_dict(), 400).items()
    }


def test_empty_input(spark):
    assert found(documents(spark, [])) == {}
