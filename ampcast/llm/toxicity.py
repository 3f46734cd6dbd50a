"""Toxicity scoring with a weakly supervised classifier.

1. Lexicon and regex voters (labelling functions) are applied to the texts. Any labelled documents
   are mined for additional lexicons, covering languages and jargon that the given voters miss.
2. A label model learns the voters' accuracies and correlations from the votes on all documents.
3. A logistic regression on terms and votes is fitted to that model's posterior labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    ln,
    make_valid_utf8,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from ampcast.llm.arrays import lengths_to_offsets, split_batches
from ampcast.llm.label_model import LabelModel, fit_label_model, logistic
from ampcast.llm.tables import (
    STEP_SETTINGS,
    deduplicate_by_id,
    sampled,
    session_settings,
    store,
    select_texts,
)
from ampcast.llm.tasks import Batches, map_batches
from ampcast.llm.toxicity_voters import VOTERS, TokenizedTexts, Voter
from ampcast.runtime.workspace import intermediates_scope

SAMPLE_DOCUMENTS = 20_000
MAX_TERMS = 2000
# The label model is fitted on one row per vote pattern, so this caps the rows sent to the driver.
MAX_VOTERS = 16

_SLICE_BYTES = 2 << 20
_MIN_TEXTS = 3
# Precision thresholds for the two mined lexicons. A term must also rank among the top terms of at
# least one toxic text and meet the minimum log-likelihood ratio.
_PRECISE, _SUGGESTIVE = 0.9, 0.4
_NUM_TOP_TERMS = 3
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
# Elastic net regularization strength (before dividing by total sample weight) and its L1 ratio.
_REG_PARAM = 0.1
_L1_RATIO = 0.9
_MAX_ITERATIONS = 50
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and label model used to train it.

    Attributes:
        weights: One coefficient per voter, followed by one per term.
    """

    voters: tuple[Voter, ...]
    label_model: LabelModel
    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) per row.

        A score depends only on the row's full text. Null and empty texts score the same as a text
        with no predictive terms. Every row is scored regardless of id; other columns are ignored.
        """
        texts_df = docs.select(col("doc_id").cast("long"), _valid_text())
        scores_df = map_batches(texts_df, self._score, "doc_id long, score double")
        return scores_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _score(self, batches: Batches) -> Batches:
        for batch, texts in _tokenize_batches(batches):
            row_indices, term_indices = texts.find(self.terms)
            logits = (
                texts.votes(self.voters) @ self.weights[: len(self.voters)]
                + self.intercept
            )
            logits += np.bincount(
                row_indices, self.weights[len(self.voters) + term_indices], len(texts)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": logistic(logits)}
            )


@intermediates_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on a corpus, optionally using labels for some of its documents.

    Null texts are treated as empty. Labels other than 0 and 1, and labels for unknown documents,
    are ignored; conflicting labels resolve to 1. Invalid and duplicate ids are handled as in
    :func:`~ampcast.llm.tables.deduplicate_by_id`. Ties between terms are broken alphabetically, and
    other columns are ignored. An empty corpus gives a model based on the voters' prior precisions.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text``.
        labels: A DataFrame with ``doc_id`` and ``toxic``.
        voters: The initial labelling functions.
        sample_documents: The maximum sample size, both for the labelled documents used to mine
            lexicons and for the soft-labelled documents used to fit the classifier.
        max_terms: The maximum number of terms in the mined lexicons and in the classifier.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"Give 1 to {MAX_VOTERS} voters.")
    docs = select_texts(docs).select("doc_id", _valid_text())
    if labels is None:
        labels = docs.limit(0).withColumn("toxic", lit(0))
    labels = labels.select("doc_id", col("toxic").cast("double")).where(
        "toxic IN (0, 1)"
    )
    labels = store(
        deduplicate_by_id(labels, content="toxic").join(docs, "doc_id", "left_semi")
    )

    in_sample = sampled(labels, "doc_id", sample_documents)
    examples_df = store(docs.where(in_sample).join(labels.where(in_sample), "doc_id"))
    voters = (*voters, *_mine_voters(examples_df, max_terms))
    apply_voters = partial(_apply_voters, voters=voters)
    votes_df = store(map_batches(docs, apply_voters, "doc_id long, ballot long"))
    label_model, posteriors_df = _fit_label_model(
        votes_df.join(labels, "doc_id", "left"), voters
    )

    in_sample = sampled(votes_df, "doc_id", sample_documents)
    soft_labels_df = votes_df.where(in_sample).join(broadcast(posteriors_df), "ballot")
    examples_df = store(docs.where(in_sample).join(soft_labels_df, "doc_id"))
    terms = tuple(_select_predictive_terms(examples_df, max_terms))
    # Add a copy of each example with no votes, so the model learns to predict from terms alone.
    vote_mask = col("ballot")
    train_df = _with_terms(examples_df, terms).withColumn(
        "ballot", explode(array(vote_mask, lit(0)))
    )
    # Add examples without text to cover voters that rarely fire, with one no-vote row per voter.
    repeated_masks = array_repeat(
        vote_mask, when(vote_mask == 0, len(voters)).otherwise(1)
    )
    votes_only_df = posteriors_df.withColumn(
        "ballot", explode(repeated_masks)
    ).withColumn("terms", array())
    train_df = train_df.unionByName(votes_only_df)
    return ToxicityModel(
        voters, label_model, terms, *_fit_classifier(train_df, len(voters), terms)
    )


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string")).alias("text")


def _select_predictive_terms(
    examples_df: DataFrame, max_terms: int
) -> dict[str, float]:
    """Map terms that predict ``toxic`` to their precisions, by descending log-likelihood ratio."""
    prevalence = examples_df.agg(avg("toxic")).first()[0] or 0.0
    schema = "term string, uses long, texts long, weight double"
    term_counts_df = map_batches(
        examples_df.select("text", "toxic"), _count_terms, schema
    )
    doc_freq = col("texts")
    toxic_weight = col("weight")

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * ln(try_divide(observed, doc_freq * expected_rate)))

    llr = llr_component(toxic_weight, prevalence) + llr_component(
        doc_freq - toxic_weight, 1 - prevalence
    )
    top_terms_df = (
        term_counts_df.groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in ("uses", "texts", "weight")])
        .where(
            (doc_freq >= _MIN_TEXTS)
            & (toxic_weight > doc_freq * max(_SUGGESTIVE, prevalence))
        )
        .where(llr >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.round(llr, 6).desc(), desc("uses"), "term")
        .limit(max_terms)
    )
    with session_settings(examples_df.sparkSession, STEP_SETTINGS):
        return {row.term: row.weight / row.texts for row in top_terms_df.collect()}


def _mine_voters(examples_df: DataFrame, max_terms: int) -> list[Voter]:
    """Build lexicon voters from the most predictive terms of each toxic example.

    Only each text's top terms are kept, because ordinary words in a heavily duplicated toxic text
    also appear to have high precision.
    """
    precisions = _select_predictive_terms(examples_df, max_terms)
    toxic_df = _with_terms(examples_df.where("toxic = 1"), list(precisions))
    top_terms_df = toxic_df.select(
        explode(F.slice("terms", 1, _NUM_TOP_TERMS))
    ).distinct()
    mined_terms = sorted(term for (term,) in top_terms_df.collect())
    high_precision_terms = [
        term for term in mined_terms if precisions[term] >= _PRECISE
    ]
    voters = [
        Voter("a precise mined term", _PRECISE, high_precision_terms),
        Voter(
            "several precise mined terms", _PRECISE, high_precision_terms, min_words=2
        ),
        Voter(
            "frequent mined terms", _PRECISE, mined_terms, min_words=2, min_share=0.005
        ),
        Voter("dense mined terms", _PRECISE, mined_terms, min_words=2, min_share=0.01),
    ]
    return [voter for voter in voters if voter.terms]


def _fit_label_model(
    votes_df: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``toxic`` posterior for each vote bitmask.

    The posteriors cover every observed bitmask and every bitmask with at most one vote.
    """
    toxic = col("toxic")
    voter_bits = 1 << np.arange(len(voters))
    count_exprs = [
        count_if(condition) for condition in (toxic.isNull(), toxic == 0, toxic == 1)
    ]
    counts_table = (
        votes_df.groupBy("ballot").agg(*count_exprs).toArrow().sort_by("ballot")
    )
    observed_masks, unlabelled, *labelled = (
        column.to_numpy() for column in counts_table.columns
    )
    priors = np.array([voter.precision for voter in voters])
    model = fit_label_model(
        observed_masks[:, None] & voter_bits > 0,
        unlabelled,
        np.stack(labelled, 1),
        priors,
    )
    masks = np.union1d(observed_masks, [0, *voter_bits])
    posteriors = pa.table(
        {"ballot": masks, "toxic": model.posteriors(masks[:, None] & voter_bits > 0)}
    )
    return model, votes_df.sparkSession.createDataFrame(posteriors)


def _fit_classifier(
    train_df: DataFrame, num_voters: int, terms: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its coefficients and intercept.

    Each soft label is expanded into a weighted positive and a weighted negative example.
    """
    # Import lazily to save memory in tasks that load this module but do not need Spark ML.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    voter_names = [f"voter {index}" for index in range(num_voters)]
    active_voters = F.filter(
        lit(voter_names), lambda _, index: getbit("ballot", index) == 1
    )
    label_weights = array(1 - col("toxic"), "toxic")
    expanded_df = train_df.select(
        concat(active_voters, "terms").alias("names"), posexplode(label_weights)
    )
    weighted_df = store(
        expanded_df.groupBy("names", col("pos").alias("label")).agg(
            F.sum("col").alias("n")
        )
    )
    num_rows, total_weight = weighted_df.agg(count("*"), F.sum("n")).first()
    coalesced_df = weighted_df.coalesce(
        num_rows // _ROWS_PER_TASK + 1
    ).sortWithinPartitions("names", "label")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*voter_names, *terms], "names", "features"
    )
    model = LogisticRegression(
        weightCol="n",
        regParam=_REG_PARAM / total_weight,
        elasticNetParam=_L1_RATIO,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(vectorizer.transform(coalesced_df.withColumn("n", F.round("n", 6) + 1e-9)))
    return model.coefficients.toArray(), model.intercept


def _with_terms(examples_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``doc_id`` and ``text`` with an array of matched terms, ordered as in ``terms``."""
    input_df = examples_df.drop("doc_id")
    schema = f"{input_df.drop('text').schema.toDDL()}, terms array<string>"
    return map_batches(input_df, partial(_list_terms, terms=terms), schema)


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    return (
        (batch, TokenizedTexts(batch["text"]))
        for batch in split_batches(batches, "text", _SLICE_BYTES)
    )


def _count_terms(batches: Batches) -> Batches:
    for batch, texts in _tokenize_batches(batches):
        yield from texts.tally(batch["toxic"].to_numpy())


def _apply_voters(batches: Batches, voters: Sequence[Voter]) -> Batches:
    for batch, texts in _tokenize_batches(batches):
        vote_masks = texts.votes(voters) @ (1 << np.arange(len(voters)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ballot": vote_masks})


def _list_terms(batches: Batches, terms: Sequence[str]) -> Batches:
    for batch, texts in _tokenize_batches(batches):
        row_indices, term_indices = texts.find(terms)
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        term_lists = pa.ListArray.from_arrays(
            offsets, pa.array(terms, pa.string()).take(term_indices)
        )
        yield batch.drop_columns("text").append_column("terms", term_lists)
