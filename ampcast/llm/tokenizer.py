"""A byte-level BPE tokenizer that is serialized to executors along with its vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from ampcast.llm.arrays import flatten_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The published pre-tokenization regex for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20
# Encoding batch size: large enough for most words to repeat, small enough to keep memory use low.
BATCH_BYTES = 4 << 20

# Long texts are encoded in chunks because a very long word would overflow the regex engine's stack.
# Where possible, a chunk ends between a word and whitespace, where the pattern splits anyway.
_PART_CHARS = 1 << 15
_PART_PATTERN = re.compile(
    rf".{{1,{_PART_CHARS}}}(?:\Z|(?<=\S)(?=[ \n]))|.{{1,{_PART_CHARS}}}",
    flags=re.DOTALL,
)


@dataclass(frozen=True)
class Tokenizer:
    """A lossless tokenizer. The end-of-document id is the highest vocabulary id plus one.

    Attributes:
        ranks: The contents of a rank file, with a base64 token and its id on each line.
        pattern: The pre-tokenization regex applied before BPE merges.
    """

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a rank file on the driver, defaulting to the vocabulary in ``$TOKENIZER_DIR``."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{vocab_path} is too large to be sent to every task.")
        return cls(vocab_path.read_bytes(), pattern)

    @cached_property
    def end_id(self) -> int:
        """The end-of-document id. No text encodes to it."""
        return _build_encoding(self).max_token_value + 1

    @cached_property
    def dtype(self) -> str:
        """The smallest little-endian dtype that fits every token id."""
        return "<u2" if self.end_id < 2**16 else "<u4"

    def encode_documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode each text and append the end-of-document id. Nulls are treated as empty.

        Most words in a batch repeat, so each distinct word is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern == SPLIT_PATTERN:
            # This pattern always splits before a space adjacent to a visible ASCII character.
            is_visible = np.pad((data > 32) & (data < 127), 1)
            is_visible[offsets + 1] = False
            is_boundary[:-1] = (data == 32) & (is_visible[:-2] | is_visible[2:])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        id_list_type = pa.large_list(pa.from_numpy_dtype(np.dtype(self.dtype)))
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded_words = map(
            partial(_encode_in_parts, _build_encoding(self)), distinct_words
        )
        ids_per_word = pa.array(
            encoded_words, id_list_type, size=len(distinct_words)
        ).take(words.indices)
        token_ids = ids_per_word.values.to_numpy()
        end_token = np.array([self.end_id], self.dtype)
        doc_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return (
            np.concatenate([token_ids[start:stop], end_token])
            for start, stop in pairwise(doc_offsets)
        )

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode ``token_ids``, which must not contain the end-of-document id."""
        return _build_encoding(self).decode(list(token_ids))


def _encode_in_parts(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= _PART_CHARS:
        return encoding.encode_ordinary(text)
    return [
        token
        for chunk in _PART_PATTERN.findall(text)
        for token in encoding.encode_ordinary(chunk)
    ]


@lru_cache(maxsize=2)
def _build_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return tiktoken.Encoding(
        "corpus", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )
