"""Test the block-wise separator scan against a sequential read of each file."""

import numpy as np
import pytest

from ampcast.llm.token_counts import count_tokens

END = 0x0101


def iter_expected_chunks(filename, tokens):
    start = 0
    separator_positions = [n for n, token in enumerate(tokens) if token == END]
    for doc_index, stop in enumerate([*separator_positions, len(tokens)]):
        if stop < len(tokens) or stop > start:
            yield filename, doc_index, start, stop - start, stop < len(tokens)
        start = stop + 1


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), (">u4", 7), ("<u2", 999)]
)
def test_merges_documents_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    # When adjacent, the two regular token ids contain the separator's bytes at an unaligned offset.
    mixed_tokens = np.random.default_rng(1).choice(
        [0x0100, 0x0001, END], 500, p=[0.45, 0.45, 0.1]
    )
    tokens_by_file = {
        "mixed.bin": mixed_tokens,
        "same again 100%.bin": mixed_tokens,
        "long.bin": [5] * 319 + [END],
        "open.bin": [END, END, 5, END] + [5] * 44,
        "no separator.bin": [5] * 40,
        "empty.bin": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\1" * (len(name) % 2)
        )
    (tmp_path / "notes.txt").write_text("not tokens")
    rows = count_tokens(
        spark, str(tmp_path), END, dtype, block_tokens=block_tokens
    ).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows) == sorted(
        row
        for name, tokens in tokens_by_file.items()
        for row in iter_expected_chunks(name, tokens)
    )


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).count() == 0
