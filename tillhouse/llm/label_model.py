"""A generative model of the votes of noisy, correlated labelling functions (LFs) given a latent label."""

from dataclasses import dataclass

import numpy as np

# A vote is -1 (negative), 0 (abstain) or 1 (positive). A label is 0, 1 or UNKNOWN.
UNKNOWN = -1
_PSEUDO_COUNT = 0.5
# Prior distribution of an LF's vote given label 0 (first row) and label 1 (second row).
_VOTE_PRIOR = np.array([[0.30, 0.69, 0.01], [0.01, 0.69, 0.30]])


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes: each vote depends on the label and on the vote of one parent LF.

    The tree follows the strongest correlations, so redundant LFs count once, unlike in a majority vote.
    ``conditionals`` holds P(vote | label, parent vote), indexed by label, LF, parent vote and vote. The root has a
    dummy parent that always abstains. ``accuracies`` holds each LF's accuracy when it does not abstain, and
    ``correlations`` holds the mutual information of each pair of LFs given the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    conditionals: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        states = np.pad(votes, ((0, 0), (0, 1))) + 1
        likelihoods = self.conditionals[
            :, np.arange(votes.shape[1]), states[:, self.parents], states[:, :-1]
        ]
        log_negative, log_positive = (
            np.log(likelihoods).sum(axis=2) + np.log(self.prior)[:, None]
        )
        return np.exp(-np.logaddexp(0, log_negative - log_positive))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_iter: int = 25
) -> LabelModel:
    """Fit the model by expectation maximisation on distinct rows of votes, each with a count and an optional label.

    Initialised from the majority vote, so no labels are required. Known labels stay fixed and constrain the estimate.
    """
    indicators = (
        (votes[:, :, None] == np.arange(-1, 2))
        .reshape(len(votes), 3 * votes.shape[1])
        .astype(float)
    )
    posterior = (votes.sum(axis=1) > 0).astype(float)
    for _ in range(num_iter):
        posterior = np.where(labels == UNKNOWN, posterior, labels)
        model = _maximisation_step(
            indicators, np.stack([1 - posterior, posterior]) * counts
        )
        posterior = model.posterior(votes)
    return model


def _maximisation_step(indicators: np.ndarray, weights: np.ndarray) -> LabelModel:
    num_lfs = indicators.shape[1] // 3
    vote_counts = (weights @ indicators).reshape(
        2, num_lfs, 3
    ) + _PSEUDO_COUNT * _VOTE_PRIOR[:, None]
    marginals = vote_counts / vote_counts.sum(axis=2, keepdims=True)
    totals = weights.sum(axis=1) + _PSEUDO_COUNT

    # Pairwise vote counts per label, smoothed slightly towards independence.
    independent = np.einsum("yia,yjb->yiajb", marginals, marginals)
    pair_counts = np.stack(
        [(indicators.T * label_weights) @ indicators for label_weights in weights]
    ).reshape(independent.shape)
    joint = (pair_counts + _PSEUDO_COUNT * independent) / totals[
        :, None, None, None, None
    ]
    prior = totals / totals.sum()
    correlations = np.einsum("y,yiajb->ij", prior, joint * np.log(joint / independent))

    parents = _maximum_spanning_tree(correlations)
    tables = [
        (
            joint[:, parent, :, lf]
            if parent < num_lfs
            else np.repeat(marginals[:, lf, None], 3, axis=1)
        )
        for lf, parent in enumerate(parents)
    ]
    conditionals = np.stack(
        [table / table.sum(axis=2, keepdims=True) for table in tables], axis=1
    )
    accuracies = (vote_counts[0, :, 0] + vote_counts[1, :, 2]) / vote_counts[
        :, :, ::2
    ].sum(axis=(0, 2))
    return LabelModel(prior, parents, conditionals, accuracies, correlations)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree (Chow and Liu, 1968), or the number of LFs for the root."""
    parents = np.full(len(edge_weights), len(edge_weights))
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
