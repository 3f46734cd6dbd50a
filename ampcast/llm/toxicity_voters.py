"""Lexicon and regex voters (labelling functions) for toxicity, and term extraction.

A *term* is either a lowercase word or a stem: a prefix of the word followed by a hyphen. Stems let
all inflected forms of a word match the same term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ampcast.llm.arrays import flatten_bytes, sorted_distinct

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Longer words are represented only by their stems, which bounds the vocabulary size.
_MAX_WORD_BYTES = 64
_SEPARATOR_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Voter:
    """A heuristic labelling function that either fires on a text or abstains.

    Attributes:
        name: A description of what the voter detects.
        precision: The prior probability that a matching text is toxic, overridden by the data
            during training. A voter that detects non-toxic text has a low value.
        terms: The lexicon. The voter fires when at least ``min_words`` words match and they make up
            at least ``min_share`` of the text's words.
        pattern: An RE2 pattern to match instead of ``terms``.
    """

    name: str
    precision: float
    terms: Sequence[str] = ()
    min_words: int = 1
    min_share: float = 0.0
    pattern: str | None = None


# Common abusive words, by category.
_INSULTS = (
    "clown cretin dumbass idiot idiots imbecile jerk loser losers moron morons".split()
)
_CONTEMPT = (
    "brainless disgusting dumb idiotic pathetic repulsive stupid vile worthless".split()
)
_DEHUMANISING = "filth lowlife parasites scum scumbag subhuman trash vermin".split()
_PROFANITY = (
    "asshole bastard bitch- bullshit dickhead fuck- motherfucker shit shitty".split()
)
_OTHER_LANGUAGES = (
    "abruti arschloch connard dummkopf estúpido idiota imbécil imbécile".split()
)
_ABUSIVE_TERMS = (*_INSULTS, *_CONTEMPT, *_DEHUMANISING, *_PROFANITY, *_OTHER_LANGUAGES)
_NAME_CALLING_PATTERN = "|".join([*_INSULTS, *_CONTEMPT, *_DEHUMANISING])

VOTERS = (
    Voter("insults", 0.8, _INSULTS),
    Voter("contempt", 0.7, _CONTEMPT),
    Voter("dehumanising words", 0.7, _DEHUMANISING),
    Voter("profanity", 0.8, _PROFANITY),
    Voter("insults in other languages", 0.8, _OTHER_LANGUAGES),
    Voter("several abusive words", 0.95, _ABUSIVE_TERMS, min_words=2),
    Voter(
        "courtesy",
        0.02,
        "appreciate grateful kindly please regards thank thanks".split(),
    ),
    Voter(
        "name calling",
        0.95,
        pattern=rf"(?i)\byou('re| are)?( such)?( an?)? ({_NAME_CALLING_PATTERN})\b",
    ),
    Voter(
        "threats",
        0.9,
        pattern=r"(?i)\b(will|gonna|going to|'ll) (kill|hurt|destroy) you\b",
    ),
    Voter(
        "dismissals",
        0.8,
        pattern=r"(?i)\b(shut up|go to hell|drop dead|kill yourself)\b",
    ),
    Voter(
        "masked swearing",
        0.7,
        pattern=r"(?i)\b(f[*#@]{2}k|f[*#@]ck|sh[*#!]t|b[*#!]tch)",
    ),
    Voter("shouting", 0.3, pattern=r"[A-Z]{3,} [A-Z]{3,}!!"),
)


class TokenizedTexts:
    """A batch of texts, tokenized into terms once for reuse. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts.fill_null("")
        lowercased = pc.utf8_lower(self._texts)
        data, offsets = flatten_bytes(
            pc.replace_substring_regex(lowercased, r"[^\0-\x7F\pL\pM\pN]", " ")
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(_SEPARATOR_TO_SPACE.take(data)),
        ]
        normalized = pa.Array.from_buffers(pa.large_string(), len(self), buffers)
        word_lists = pc.ascii_split_whitespace(normalized)
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary.cast(pa.string())
        self._rows = word_lists.value_parent_indices().to_numpy()
        self._words = encoded.indices.to_numpy()

        byte_lengths = pc.binary_length(words).to_numpy()
        char_lengths = pc.utf8_length(words).to_numpy()
        self._forms = [
            pc.if_else(
                (byte_lengths > 0) & (byte_lengths <= _MAX_WORD_BYTES), words, None
            )
        ]
        for stem_length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), "-", ""
            )
            self._forms.append(pc.if_else(char_lengths >= stem_length, stems, None))

    def __len__(self) -> int:
        return len(self._texts)

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, term index) matches as two parallel arrays."""
        pair_keys = []
        for term_indices in self._numbered(terms):
            matches = np.flatnonzero((term_indices >= 0).take(self._words))
            pair_keys.append(
                self._rows[matches] * len(terms) + term_indices[self._words[matches]]
            )
        return np.divmod(sorted_distinct(np.concatenate(pair_keys)), len(terms))

    def tally(self, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield frequency statistics for each ``term``.

        ``uses`` is the occurrence count, ``texts`` the document frequency, and ``weight`` the total
        weight of the texts that contain the term.
        """
        for form in self._forms:
            terms = form.dictionary_encode(null_encoding="encode")
            term_indices = terms.indices.to_numpy().take(self._words)
            num_terms = len(terms.dictionary)
            row_indices, row_terms = np.divmod(
                sorted_distinct(self._rows * num_terms + term_indices), num_terms
            )
            columns = {
                "term": terms.dictionary,
                "uses": np.bincount(term_indices),
                "texts": np.bincount(row_terms),
                "weight": np.bincount(row_terms, weights[row_indices]).astype(float),
            }
            yield pa.record_batch(columns).drop_null()

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        terms = sorted({term for voter in voters for term in voter.terms})
        # Bitmask of the voters that list each term. The last entry is zero, for unknown terms.
        term_masks = sum(
            np.isin([*terms, ""], voter.terms) << i for i, voter in enumerate(voters)
        )
        word_masks = np.bitwise_or.reduce(
            [term_masks[indices] for indices in self._numbered(terms)]
        )
        matches = np.flatnonzero((word_masks > 0).take(self._words))
        row_indices = self._rows[matches]
        match_masks = word_masks[self._words[matches]]
        word_counts = np.bincount(self._rows, minlength=len(self))
        votes = np.empty((len(self), len(voters)), bool)
        for i, voter in enumerate(voters):
            if voter.pattern:
                votes[:, i] = pc.match_substring_regex(self._texts, voter.pattern)
            else:
                match_counts = np.bincount(
                    row_indices[match_masks >> i & 1 > 0], minlength=len(self)
                )
                votes[:, i] = match_counts >= np.maximum(
                    voter.min_words, voter.min_share * word_counts
                )
        return votes

    def _numbered(self, terms: Sequence[str]) -> Iterator[np.ndarray]:
        """For each word form, yield the distinct words' indices in ``terms`` (-1 if absent)."""
        vocabulary = pa.array(terms, pa.string())
        return (
            pc.index_in(form, vocabulary).fill_null(-1).to_numpy()
            for form in self._forms
        )
