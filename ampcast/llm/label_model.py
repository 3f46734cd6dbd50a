"""Generative label model for noisy, correlated labelling functions (after Ratner et al., 2017).

Labelling functions (LFs) are conditionally independent given the latent label, except that each may
depend on one parent LF. The dependencies form a forest, selected by conditional mutual information
(Chow and Liu, 1968), so redundant LFs are not double-counted. The model is fitted by expectation
maximisation on the document count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Additive smoothing, so that unseen events do not get zero probability.
_SMOOTHING = 0.05
# Weight of each LF's prior precision, as a number of pseudo-documents.
_PRIOR_DOCUMENTS = 2.0
# Weaker correlations are treated as estimation noise rather than dependencies.
_MIN_CORRELATION = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    Attributes:
        prevalence: Fraction of documents that are positive.
        parents: Index of each LF's parent, or its own index if it has none.
        fire_rates: Firing probabilities, indexed by label, LF, and whether its parent fires.
        precisions: For each LF, the fraction of positives among the documents it fires on.
        correlations: Pairwise LF correlations, conditional on the label.
    """

    prevalence: float
    parents: np.ndarray
    fire_rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of a boolean vote matrix."""
        lf_indices = np.arange(len(self.parents))
        rates = self.fire_rates[:, lf_indices, votes[:, self.parents].astype(int)]
        log_lik_negative, log_lik_positive = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        log_odds = (
            log_lik_positive
            - log_lik_negative
            + np.log(self.prevalence / (1 - self.prevalence))
        )
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray,
    unlabelled_counts: np.ndarray,
    labelled_counts: np.ndarray,
    prior_precisions: np.ndarray,
) -> LabelModel:
    """Estimate the accuracies and correlations of the labelling functions.

    Args:
        votes: Boolean matrix with one row per distinct vote pattern.
        unlabelled_counts: Number of unlabelled documents per pattern.
        labelled_counts: Numbers of known negative and positive documents per pattern. May be all
            zero. If there are any labels, however few, the total weight of the unlabelled documents
            is capped at the number of labelled ones.
        prior_precisions: Prior precision of each LF.
    """
    if 0 < labelled_counts.sum() < unlabelled_counts.sum():
        unlabelled_counts = unlabelled_counts * (
            labelled_counts.sum() / unlabelled_counts.sum()
        )
    # Encode the priors as pseudo-documents on which either a single LF or no LF fires.
    votes = np.vstack(
        [votes, np.eye(len(prior_precisions) + 1, len(prior_precisions), dtype=bool)]
    )
    pseudo_counts = np.vstack(
        [
            np.column_stack([1 - prior_precisions, prior_precisions]),
            [len(prior_precisions), 0],
        ]
    )
    fixed_counts = np.vstack([labelled_counts, _PRIOR_DOCUMENTS * pseudo_counts]).T
    unlabelled_counts = np.append(unlabelled_counts, np.zeros(len(pseudo_counts)))

    posteriors = 1 - np.prod(1 - votes * prior_precisions, axis=1)
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(
            votes,
            fixed_counts + unlabelled_counts * np.stack([1 - posteriors, posteriors]),
        )
        prev_posteriors = posteriors
        posteriors = model.posteriors(votes)
        if np.abs(posteriors - prev_posteriors).max() < _TOLERANCE:
            break
    return model


def _estimate_parameters(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Estimate the model from negative and positive document counts per pattern (the M-step)."""
    lf_indices = np.arange(votes.shape[1])
    states = np.stack([~votes, votes], axis=2).reshape(len(votes), -1).astype(float)
    # Axes after reshaping: label, first LF, its state, second LF, its state.
    joint_counts = (
        np.stack([(states.T * weights) @ states for weights in class_counts])
        + _SMOOTHING
    )
    joint_counts = joint_counts.reshape(2, len(lf_indices), 2, len(lf_indices), 2)
    totals = joint_counts.sum(axis=(2, 4), keepdims=True)
    expected_counts = (
        joint_counts.sum(axis=4, keepdims=True)
        * joint_counts.sum(axis=2, keepdims=True)
        / totals
    )
    mutual_info = (joint_counts * np.log(joint_counts / expected_counts)).sum(
        axis=(0, 2, 4)
    )
    covariances = (joint_counts - expected_counts)[:, :, 1, :, 1].sum(axis=0)
    correlations = covariances / np.sqrt(
        np.outer(np.diag(covariances), np.diag(covariances))
    )
    # Apply the Bayesian information criterion penalty for each dependency's two parameters.
    gains = mutual_info - np.log(class_counts.sum())
    parents = _build_max_spanning_forest(
        gains * (np.abs(correlations) >= _MIN_CORRELATION)
    )

    counts = joint_counts[:, lf_indices, :, parents, :].swapaxes(0, 1)
    marginal_counts = counts.sum(axis=3, keepdims=True)
    counts = np.where((parents == lf_indices)[:, None, None], marginal_counts, counts)
    return LabelModel(
        prevalence=float(totals[1, 0, 0, 0, 0] / totals[:, 0, 0, 0, 0].sum()),
        parents=parents,
        fire_rates=counts[:, :, 1] / counts.sum(axis=2),
        precisions=marginal_counts[1, :, 1, 0]
        / marginal_counts[:, :, 1, 0].sum(axis=0),
        correlations=correlations,
    )


def _build_max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest. A root is its own parent."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node][improved]
    return parents
