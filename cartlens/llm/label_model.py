"""A generative label model that combines labelling function (LF) votes into probabilistic labels.

Given the true class, each LF fires with a probability that may depend on one other LF
(tree-augmented naive Bayes). The tree is chosen to capture as much of their correlation as possible
(Chow and Liu, 1968), so redundant LFs are not double-counted. The tree and probabilities are
estimated jointly by expectation maximisation. Vote pattern counts are a sufficient statistic, and
stay small regardless of corpus size.
"""

from typing import NamedTuple

import numpy as np

from cartlens.llm.lstm import sigmoid

_MAX_ITERATIONS, _SETTLED = 1_000, 1e-4


class LabelModel(NamedTuple):
    """Fitted parameters of the label model.

    ``firing[y, i, v]`` is the probability that LF i fires in class y if ``parents[i]`` votes v.
    The root of the tree is its own parent. ``accuracy`` is each LF's precision when it fires, and
    ``correlation`` holds the pairwise LF correlations within the positive class.
    """

    prevalence: float
    parents: np.ndarray
    firing: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        probs = self.firing[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        loglik_neg, loglik_pos = np.log(np.where(votes, probs, 1 - probs)).sum(axis=2)
        return sigmoid(
            np.log(self.prevalence / (1 - self.prevalence)) + loglik_pos - loglik_neg
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit to rows of boolean ``votes`` that occur ``counts`` times; ``labels`` are 0, 1 or NaN.

    Labels are optional: EM is initialised by treating each vote as evidence for the positive
    class. If both classes have labelled rows, the total weight of unlabelled rows is capped at that
    of the labelled ones, so that a large corpus cannot make the classes drift from the labels.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if len(set(labels[is_labelled])) == 2:
        weights[~is_labelled] *= min(
            1, counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1)
        )
    posterior = 1 - 0.25 ** votes.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(is_labelled, labels, posterior)
        model = _m_step(votes, np.stack([1 - soft_labels, soft_labels]) * weights)
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < _SETTLED:
            break
    return model


def _m_step(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Estimate the model from each vote pattern's expected count in each class."""
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    # joint[y, i, u, j, v] is the expected count in class y where LF i votes u and LF j votes v.
    joint = np.stack(
        [(one_hot.T * counts) @ one_hot for counts in class_counts]
    ).reshape(2, n_lfs, 2, n_lfs, 2)
    totals = class_counts.sum(axis=1)
    vote_counts = class_counts @ votes
    prevalence = (totals[1] + 0.5) / (totals.sum() + 1)
    # Smooth with one pseudo-count split by class prior, so an LF that never fires is uninformative.
    priors = np.array([[1 - prevalence], [prevalence]])
    rates = (vote_counts + priors) / (totals[:, None] + 2 * priors)

    parents = _maximum_spanning_tree(_conditional_mutual_information(joint))
    lf_indices = np.arange(n_lfs)
    parent_joint = joint[:, lf_indices, :, parents].transpose(1, 0, 2, 3)
    firing = (parent_joint[:, :, 1] + rates[..., None]) / (parent_joint.sum(axis=2) + 1)
    firing[:, parents == lf_indices] = rates[:, parents == lf_indices, None]

    covariance = joint[1, :, 1, :, 1] * totals[1] - np.outer(
        vote_counts[1], vote_counts[1]
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    return LabelModel(
        prevalence,
        parents,
        firing.clip(1e-9, 1 - 1e-9),
        accuracy=(vote_counts[1] + prevalence) / (vote_counts.sum(axis=0) + 1),
        correlation=covariance / np.outer(stddev, stddev),
    )


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each LF pair, conditioned on the class."""
    joint = joint + 1e-9
    expected = joint.sum(axis=2, keepdims=True) * joint.sum(axis=4, keepdims=True)
    expected /= joint.sum(axis=(2, 4), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 2, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, by Prim's algorithm from node 0."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
