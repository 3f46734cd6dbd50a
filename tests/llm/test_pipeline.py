"""Test the pipeline end to end on a corpus with injected cases. The abusive text is synthetic."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from ampcast.llm.tokenizer import Tokenizer
from ampcast.runtime.session import create_small_dataframe
from tests.llm.corpora import TextGenerator, documents, make_documents_with_edge_cases
from tests.llm.test_packing import count_unpacked_documents

BENCHMARK_ITEM = TextGenerator(9)(30)


@pytest.fixture
def folder(spark, tmp_path):
    labels = create_small_dataframe(
        spark, [(n, int(n < 4)) for n in range(2, 30)], "doc_id long, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark = create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, folder):
    text_gen = TextGenerator(1)
    texts = [text_gen(200) + " you stupid idiot, moron" * (n < 4) for n in range(40)]
    texts += [
        texts[10],
        text_gen.reworded(texts[11], 1),
        f"{text_gen(80)} {text_gen.mistyped(BENCHMARK_ITEM, 3)}",
    ]
    docs, texts = make_documents_with_edge_cases(spark, [*texts, text_gen(30_000)])
    docs.write.parquet(str(folder / "documents.parquet"))
    sequences = (
        corpus_pipeline.run(spark, str(folder), str(folder / "out"))
        .toArrow()
        .to_pylist()
    )

    stage_outputs = [
        pd.read_parquet(folder / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(output.columns) == docs.columns for output in stage_outputs)
    remaining_ids = set(texts)
    for output, removed_ids in zip(stage_outputs, [{0, 1, 2, 3}, {40, 41}, {42}]):
        assert sorted(output.doc_id) == sorted(
            remaining_ids := remaining_ids - removed_ids
        )
    copies = Counter(zip(stage_outputs[3].doc_id, stage_outputs[3].text))
    assert (
        set(copies) == {(n, texts[n]) for n in remaining_ids - {-1, -2, -3}}
        and 2 in copies.values()
    )
    assert count_unpacked_documents(sequences, Tokenizer.from_file()) == copies


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
