"""Test source mixing against reference target redistribution and a full sort of each source."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from ampcast.llm.mixing import mix_sources, repeat_documents
from tests.llm.corpora import documents, make_documents, make_documents_with_edge_cases


def expected_target_sizes(sizes, weights, total_share):
    remaining, capped = total_share * sum(sizes.values()), {}
    while True:
        total_weight = sum(weights[name] for name in sizes if name not in capped)
        uncapped = {
            name: remaining * weights[name] / total_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, target in uncapped.items()
            if target > 2 * sizes[name]
        }
        if not newly_capped:
            return uncapped | capped
        remaining, capped = (
            remaining - sum(newly_capped.values()),
            capped | newly_capped,
        )


def pareto_copies(ids, sizes, target):
    full_copies, remainder = divmod(target, sizes.sum())
    priorities = 2 ** (np.round(16 * np.log2(sizes)) / 16)
    low = 0.0
    high = 1.0
    for _ in range(100):
        probabilities = np.minimum(priorities * (scale := (low + high) / 2), 1)
        low, high = (scale, high) if probabilities @ sizes < remainder else (low, scale)
    seed = xxhash.xxh64_intdigest(np.int32(0), 42)
    draws = (
        np.array([(xxhash.xxh64_intdigest(np.int64(n), seed) >> 12) + 0.5 for n in ids])
        / 2**52
    )
    order = np.argsort(draws / (1 - draws) * (1 - probabilities) / probabilities)
    sampled = np.empty(len(ids), bool)
    sampled[order] = np.cumsum(sizes[order]) - sizes[order] / 2 <= remainder
    return full_copies + sampled


def to_pandas(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def test_mix_matches_full_sort_of_each_source(spark, slice_rows):
    slice_rows(25)
    rng = np.random.default_rng(1)
    source_names = ["B", "a", "src10", "src2", "ｚ", "😀", None]
    sources = rng.choice(
        len(source_names), 900, p=[0.02, 0.4, 0.1, 0.08, 0.2, 0.1, 0.1]
    )
    sizes = rng.geometric(0.02, 900)
    rows = [(n, "a b\t" * sizes[n], source_names[sources[n]]) for n in range(900)]
    mix = to_pandas(
        mix_sources(make_documents(spark, rows), (3, 1, 2), total_share=1.5)
    )
    source_sizes = {n: sizes[sources == n].sum() for n in range(7)}
    assert (
        mix["size"].tolist() == sizes.tolist()
        and (mix.taken == mix.copies * sizes).all()
    )
    for source, target in expected_target_sizes(
        source_sizes, [3, 1, 2] * 3, 1.5
    ).items():
        source_rows = mix[sources == source]
        assert source_rows.target.tolist() == pytest.approx([target] * len(source_rows))
        assert (source_rows.source_size == source_sizes[source]).all()
        assert (
            source_rows.copies
            == pareto_copies(source_rows.index, source_rows["size"].to_numpy(), target)
        ).all()
        assert abs(source_rows.taken.sum() - target) <= source_rows["size"].max() / 2


def test_inclusion_probabilities_follow_priorities(spark):
    quality = lit([1.0, 3.0, 100.0, math.nan])[(col("doc_id") % 4).cast("int")]
    docs = documents(spark, ["five words in every text"] * 4000).withColumn(
        "quality", quality
    )
    mix = to_pandas(
        mix_sources(docs, {"web": 1, "absent": 5}, total_share=0.5, priority="quality")
    )
    assert mix.copies.sum() == 2000
    sampling_rates = mix.copies.groupby(mix.index % 4).mean()
    assert sampling_rates.tolist() == pytest.approx([0.25, 0.75, 1, 0], abs=0.04)


def test_edge_case_rows_are_sized_and_repeated_intact(spark):
    docs, texts = make_documents_with_edge_cases(
        spark, ["one two", "word " * 300_000, "three"]
    )
    mix = mix_sources(docs, {"web": 1, None: 1}, total_share=5)
    sizes = {n: len(re.findall(r"[^ \t-\r]+", text or "")) for n, text in texts.items()}
    assert to_pandas(mix)["size"].to_dict() == sizes
    repeated = repeat_documents(docs, mix)
    assert repeated.columns == docs.columns
    assert Counter(row[:2] for row in repeated.collect()) == {
        (n, texts[n]): 2 for n in texts if sizes[n]
    }


def test_samples_nothing_for_empty_input_null_text_or_unweighted_source(spark):
    assert mix_sources(documents(spark, []), [1]).count() == 0
    assert mix_sources(documents(spark, [None]), [1]).first()[1:] == (0, 0, 0.0, 0, 0)
    assert mix_sources(documents(spark, ["a"]), {"other": 1}).first().copies == 0
