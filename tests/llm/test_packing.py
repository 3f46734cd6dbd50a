"""Test that packed token files round-trip exactly and best-fit packing matches a linear search."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampcast.llm import tokenizer
from ampcast.llm.packing import best_fit_decreasing, read_packed, write_packed
from ampcast.llm.tokenizer import Tokenizer
from tests.llm.corpora import TextGenerator, documents, make_documents_with_edge_cases


@pytest.fixture(scope="module")
def vocabulary():
    return Tokenizer.from_file()


def with_lists(row):
    columns = ("input_ids", "position_ids")
    return row | {
        name: np.frombuffer(row[name], row["dtype"]).tolist() for name in columns
    }


def count_unpacked_documents(sequences, vocabulary):
    """Unpack the sequences and count the occurrences of each (doc_id, text) pair."""
    segments = defaultdict(dict)
    for row in map(with_lists, sequences):
        segment_keys = zip(
            row["doc_ids"], row["instances"], row["offsets"], strict=True
        )
        for (doc_id, instance, offset), (start, stop) in zip(
            segment_keys, pairwise(row["cu_seqlens"])
        ):
            assert row["position_ids"][start:stop] == list(range(stop - start))
            assert offset not in segments[doc_id, instance]
            segments[doc_id, instance][offset] = row["input_ids"][start:stop]
        assert row["cu_seqlens"][-1] == row["n_tokens"]
        assert set(row["input_ids"][row["n_tokens"] :]) <= {vocabulary.end_id}
    counts = Counter()
    for (doc_id, _), parts in segments.items():
        *token_ids, last_id = (
            token for offset in sorted(parts) for token in parts[offset]
        )
        assert last_id == vocabulary.end_id
        counts[doc_id, vocabulary.decode(token_ids)] += 1
    return counts


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_spaces if space >= length), default=None
        )
        if best_fit:
            free_spaces.remove(best_fit)
        free_spaces.append((best_fit or capacity) - length)
    loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert sorted(capacity - loads) == sorted(free_spaces)


def test_write_read_round_trip_preserves_all_rows(spark, vocabulary, tmp_path):
    text_gen = TextGenerator(1)
    texts = [text_gen(n) for n in range(60)] + [
        text_gen(20_000),
        "a" * 70_000,
        "x <|endoftext|> y",
    ]
    docs, _ = make_documents_with_edge_cases(spark, texts)
    manifest = write_packed(
        docs, str(tmp_path), vocabulary, 64, shard_bytes=50_000
    ).collect()
    sequences = read_packed(spark, str(tmp_path)).toArrow().to_pylist()
    assert count_unpacked_documents(sequences, vocabulary) == Counter(
        (r[0], r[1] or "") for r in docs.collect()
    )
    assert len(manifest) > 3 and sum(
        row.n_tokens for row in manifest
    ) > 0.98 * 64 * len(sequences)
    assert all(offset % 64 == 0 for row in sequences for offset in row["offsets"])

    matrix = np.load(tmp_path / "shard-00000000.ids.npy", mmap_mode="r")
    assert matrix.dtype == np.uint16
    assert matrix.tobytes() == b"".join(
        row["input_ids"] for row in sequences if row["shard"] == 0
    )


def test_output_is_independent_of_partitioning(spark, vocabulary, tmp_path):
    texts = [TextGenerator(n)(10) for n in range(30)]
    for n_partitions in (1, 5):
        write_packed(
            documents(spark, texts, n_partitions),
            str(tmp_path / str(n_partitions)),
            vocabulary,
            128,
        )
    assert len({path.read_bytes() for path in tmp_path.glob("*/*.npy")}) == 1


def assert_matches_unchunked_encoding(vocabulary, texts):
    encoding = tokenizer._build_encoding(vocabulary)
    expected = [
        [*encoding.encode_ordinary(text or ""), vocabulary.end_id] for text in texts
    ]
    assert (
        list(map(list, vocabulary.encode_documents(pa.array(texts, pa.string()))))
        == expected
    )


def test_long_texts_match_unchunked_encoding(vocabulary):
    text = TextGenerator(2)(20_000)
    texts = [text.replace("a ", "é  \n "), None, text.replace(" ", "\n")]
    assert_matches_unchunked_encoding(vocabulary, texts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"   \n\t\xa0\x1f\x85é.1", "the", "'s"])).map("".join)
    )
)
def test_word_splitting_preserves_token_ids(vocabulary, texts):
    assert_matches_unchunked_encoding(vocabulary, texts)


def test_writes_empty_input_and_rejects_existing_output(spark, vocabulary, tmp_path):
    assert write_packed(documents(spark, []), str(tmp_path), vocabulary).count() == 0
    assert read_packed(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_packed(documents(spark, ["a"]), str(tmp_path), vocabulary)
