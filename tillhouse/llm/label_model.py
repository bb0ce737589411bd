"""A generative model of noisy, correlated labelling functions (LFs), after Ratner et al., 2017.

The true label is latent. Given the label, each LF votes or abstains with a probability that also
depends on its parent in the tree of strongest correlations (Chow and Liu, 1968). This avoids
double-counting redundant LFs. Expectation-maximisation learns the tree and the probabilities
using only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.logistic import sigmoid

MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-6
PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Conditional probabilities ``chances[label, LF, parent voted, LF voted]`` and LF statistics.

    ``accuracies`` holds each LF's accuracy when it does not abstain. ``correlations`` holds each
    LF's within-class correlation with its parent; the first LF is its own parent.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a documents-by-LFs vote matrix."""
        votes = votes.astype(int)
        likelihoods = self.chances[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        log_lik_0, log_lik_1 = np.log(likelihoods).sum(axis=2)
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.prior / (1 - self.prior)))


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    polarities: np.ndarray,
    known_patterns: np.ndarray,
    known_labels: np.ndarray,
) -> LabelModel:
    """Fit the model to vote pattern ``counts``; ``polarities`` is the label each LF votes for.

    Labelled documents, if any, keep the latent class from drifting to an unrelated split of the
    corpus. Their total weight equals that of the corpus.
    """
    all_patterns = np.vstack([patterns, known_patterns]).astype(float)
    known_weights = np.array([1 - known_labels, known_labels])
    known_weights = known_weights * counts.sum() / max(len(known_labels), 1)
    posteriors = (patterns @ np.where(polarities, 1, -1) > 0).astype(float)
    for _ in range(MAX_ITERATIONS):
        weights = np.hstack(
            [counts * np.array([1 - posteriors, posteriors]), known_weights]
        )
        model = _estimate_parameters(all_patterns, weights, polarities)
        posteriors, prev_posteriors = model.posterior(patterns), posteriors
        if (
            counts @ np.abs(posteriors - prev_posteriors)
            <= CONVERGENCE_TOLERANCE * counts.sum()
        ):
            break
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    states = np.stack([1 - votes, votes], axis=2)
    # joint[label, LF i, LF j, j voted, i voted]
    joint = (
        np.einsum("yn,nia,njb->yijba", weights, states, states, optimize=True)
        + PSEUDO_COUNT
    )
    marginal_i = joint.sum(axis=3, keepdims=True)
    marginal_j = joint.sum(axis=4, keepdims=True)
    totals = joint.sum(axis=(3, 4), keepdims=True)
    parents = _maximum_spanning_tree(
        (joint * np.log(joint * totals / (marginal_i * marginal_j))).sum(axis=(0, 3, 4))
    )

    lf_indices = np.arange(len(parents))
    conditional_probs = (joint / marginal_j)[:, lf_indices, parents]
    conditional_probs[:, 0] = (marginal_i / totals)[:, 0, 0]
    vote_counts = weights @ votes + PSEUDO_COUNT
    covariance = (joint - marginal_i * marginal_j / totals)[..., 1, 1].sum(axis=0)
    variance = (marginal_i.prod(axis=4, keepdims=True) / totals).sum(axis=(0, 3, 4))
    return LabelModel(
        prior=(weights[1].sum() + PSEUDO_COUNT) / (weights.sum() + 1),
        parents=parents,
        chances=conditional_probs,
        accuracies=vote_counts[polarities.astype(int), lf_indices]
        / vote_counts.sum(axis=0),
        correlations=(covariance / np.sqrt(variance * variance.T))[lf_indices, parents],
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(~in_tree[:, None] & in_tree, edge_weights, -np.inf)
        child, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
