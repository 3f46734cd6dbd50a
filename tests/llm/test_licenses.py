"""Test licence scanning against the Dice coefficients of all passage-template pairs."""

import re
from itertools import accumulate, combinations, pairwise

import pytest

from ampcast.llm import licenses
from ampcast.llm.license_templates import TEMPLATES
from ampcast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    make_documents_with_edge_cases,
)

FULL_TEXTS = dict(reversed(TEMPLATES))


def words(text):
    stripped = re.sub(licenses.COPYRIGHT_STATEMENT, " ", text)
    return re.findall(r"[^\W_]+", stripped.lower())


def bigrams(text):
    return set(pairwise(words(text)))


def best_match(passage_bigrams, templates):
    return min(
        (-2 * len(passage_bigrams & t) / (len(passage_bigrams) + len(t)), name)
        for name, t in templates
    )


def match_line_spans(text, templates):
    """Return the best match per line span, skipping spans mostly inside a better-scoring one."""
    boundaries = sorted({0, *accumulate(len(words(line)) for line in text.split("\n"))})
    spans = combinations(boundaries, 2)
    all_words = words(text)
    scored_spans = [
        (a, b, best_match(set(pairwise(all_words[a:b])), templates)) for a, b in spans
    ]
    return [
        span_match
        for a, b, span_match in scored_spans
        if all(
            span_match[0] <= neg_dice
            for c, d, (neg_dice, _) in scored_spans
            if 2 * (min(b, d) - max(a, c)) > b - a
        )
    ]


def expected_row(text, min_dice):
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
    passages = [text, *re.split(licenses.PARAGRAPH_BREAK, text), *text.split("\n")]
    matches = [
        best_match(passage_bigrams, templates)
        for passage_bigrams in map(bigrams, passages)
    ]
    matches += match_line_spans(text, templates)
    matches = sorted(
        (neg_dice, name) for neg_dice, name in matches if -neg_dice >= min_dice
    )
    best = (matches[0][1], -matches[0][0]) if matches else (None, None)
    return *best, sorted({name for _, name in matches})


@pytest.mark.parametrize("min_dice", [0.8, 0.5])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    text_gen = TextGenerator(1)
    template_texts = [template_text for _, template_text in TEMPLATES]
    texts = [
        f"{t} {text_gen(len(t) * (n % 5) // 24)}" for n, t in enumerate(template_texts)
    ]
    texts += [
        f"{text_gen(30)}\n{text_gen.mistyped(t, 2)}\n\n{template_texts[-9]}"
        for t in template_texts[::3]
    ]
    docs, texts = make_documents_with_edge_cases(
        spark, [*texts, *(t[: len(t) * 2 // 3] for t in template_texts)]
    )
    rows = collect_by_id(scan_licenses(docs, min_dice=min_dice))
    assert {
        n: (row["license"], row["dice"], row["licenses"]) for n, row in rows.items()
    } == {n: expected_row(text or "", min_dice) for n, text in texts.items()}


def test_detects_licence_files_headers_and_notices(spark):
    text_gen = TextGenerator(2)
    header = "\n".join(f"# {line}" for line in FULL_TEXTS["Apache-2.0"].split("\n"))
    # The copyright holders are fictional.
    cases = {
        f"Copyright (c) 2021 Ada Example\n\n{FULL_TEXTS['BSD-3-Clause']}": (
            "BSD-3-Clause",
            "text",
        ),
        f"{header}\n\n{text_gen(500)}": ("Apache-2.0", "paragraph"),
        f"{text_gen(100_000)}\nRELEASED under the MIT license": ("MIT", "line"),
        f"{text_gen(50)}\n© 2020 Example Ltd. All rights reserved.": (
            TEMPLATES[4][0],
            "line",
        ),
        "A driving license is needed under the rules of the road.": (None, None),
    }
    rows = collect_by_id(scan_licenses(documents(spark, list(cases))))
    assert [(rows[n]["license"], rows[n]["scope"]) for n in range(5)] == list(
        cases.values()
    )


def test_detects_multi_paragraph_licence_embedded_in_text(spark):
    text_gen = TextGenerator(3)
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"]
    cases = [
        (
            name,
            sep.join(
                [text_gen(500), FULL_TEXTS[name].replace("\n\n", sep), text_gen(500)]
            ),
        )
        for name in names
        for sep in ("\n\n", "\n", "\r\n#\r\n")
    ]
    cases.append(
        (
            "MIT",
            f"{text_gen(500)} {FULL_TEXTS['MIT']} {text_gen(500)}".replace(" ", "\n"),
        )
    )
    rows = collect_by_id(scan_licenses(documents(spark, [text for _, text in cases])))
    assert [tuple(rows[n].values())[1:] for n in range(len(cases))] == [
        (name, 1.0, "run", [name]) for name, _ in cases
    ]


def test_detects_adjacent_and_interrupted_licences(spark):
    text_gen = TextGenerator(4)
    names = ["BSD-3-Clause", "GPL-3.0", "MIT"]
    embedded_texts = [
        "\n".join(FULL_TEXTS[name] for name in names),
        FULL_TEXTS["MIT"].replace("\n\n", "\nAll rights reserved.\n", 1),
        FULL_TEXTS["MIT"].replace("\n\n", "\n" + f"{'la ' * 100}\n" * 60, 1),
    ]
    texts = [
        f"{text_gen(500)}\n{embedded}\n{text_gen(500)}" for embedded in embedded_texts
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[n]["licenses"] for n in range(3)] == [
        names,
        [TEMPLATES[4][0], "MIT"],
        ["MIT"],
    ]


def test_ties_break_by_name_and_size_bound_is_inclusive(spark):
    templates = [("Z", "a b c"), ("Y", "a b c"), ("empty", "")]
    row = scan_licenses(documents(spark, ["a b c d"]), templates).first()
    assert (row.license, row.dice, row.licenses) == ("Y", 0.8, ["Y"])


def test_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert scan_licenses(documents(spark, ["a b"]), []).first().licenses == []
