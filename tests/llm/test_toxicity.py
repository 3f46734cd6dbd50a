"""Test the label model on votes with known ground truth, and the classifier on held-out labels.

The abusive sentences and slang are synthetic test data.
"""

import numpy as np
import pandas as pd
import pytest

from ampcast.llm import queries
from ampcast.llm.label_model import fit_label_model
from ampcast.llm.toxicity import fit_toxicity
from ampcast.runtime.session import create_small_dataframe
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    make_documents_with_edge_cases,
)


def predictions(model, spark, texts):
    rows = collect_by_id(model.score(documents(spark, texts)))
    return [rows[n]["predicted"] for n in range(len(texts))]


def test_label_model_recovers_precisions_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(100_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.02, 0.05, 0.01, 0.1, 0.4]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.zeros((len(counts), 2)), np.full(6, 0.7)
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.precisions == pytest.approx(
        [y_true[v].mean() for v in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 3]
    assert model.correlations[3, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    single_posterior, correlated_posterior = model.posteriors(
        np.array([[0, 0, 0, 1, 0, 0], [0, 0, 0, 1, 0, 1]], bool)
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.03)


def test_learns_slang_from_labels_despite_edge_case_rows(spark):
    text_gen = TextGenerator(1)
    texts = [
        text_gen(60) + (f" Zorblax{text_gen(1)}, zorblaxed" * (n % 6 == 0))
        for n in range(240)
    ]
    docs, _ = make_documents_with_edge_cases(spark, texts)
    label_rows = [(n, int(n % 6 == 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        docs, create_small_dataframe(spark, label_rows, "doc_id long, toxic int")
    )
    unseen_texts = [
        f"{text_gen(50)} zorblaxy ZORBLAXIAN",
        "you are an idiot, a moron",
        text_gen(50),
        "",
        None,
    ]
    assert predictions(model, spark, unseen_texts) == [1, 1, 0, 0, 0]
    scores = model.score(docs).toArrow()["score"].to_numpy()
    assert len(scores) == docs.count() and ((scores >= 0) & (scores <= 1)).all()


def test_weak_supervision_learns_new_terms_without_labels(spark):
    text_gen = TextGenerator(2)
    toxic_phrases = [
        "you stupid moron",
        "pathetic scum, shut up",
        "what a worthless idiot",
    ]
    texts = [
        f"{text_gen(40)} {toxic_phrases[n % 3]} grobnik" if n % 5 == 0 else text_gen(40)
        for n in range(300)
    ]
    model = fit_toxicity(documents(spark, texts), sample_documents=200)
    unseen_texts = [
        f"{text_gen(150_000)} {toxic_phrases[0]} grobnik",
        "thank you, I appreciate it",
    ]
    assert predictions(model, spark, unseen_texts) == [1, 0]
    assert model.weights[len(model.voters) + model.terms.index("grobnik")] > 0


def test_empty_corpus_falls_back_to_priors(spark):
    model = fit_toxicity(documents(spark, []))
    assert predictions(
        model, spark, ["I will kill you, you moron", "good morning"]
    ) == [1, 0]
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_recall_and_precision(spark, data_root):
    scores = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    baseline = collect_by_id(queries.toxicity_scores(spark, str(data_dir)))
    labels = pd.read_parquet(data_dir / "labels.parquet")
    labels["toxic"] ^= labels.doc_id.map(lambda doc_id: baseline[doc_id]["held_out"])
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(data_dir / "documents.parquet").assign(
        lang="xx", source="other"
    )
    docs.to_parquet(tmp_path / "documents.parquet")
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == baseline
