"""A generative label model that combines noisy labeling function (LF) votes into probabilities.

Based on Ratner et al., "Data programming" (NeurIPS 2016). Given the latent label, each LF may
depend on one other LF, following a forest of the strongest correlations (Chow and Liu, 1968), so
redundant LFs are not double-counted. The forest and its probability tables are fitted jointly by
expectation-maximisation, using the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

# A vote is 0 if the LF does not fire, 1 for a weak signal and 2 for a strong signal.
N_VOTES = 3

_ITERATIONS = 30
_SMOOTHING = 0.1

# Fraction of unlabelled documents with a strong vote that are assumed to have label 1.
_STRONG_VOTE_CONFIDENCE = 0.9

# Weight of a labelled document relative to an unlabelled one. Without it, the latent label drifts
# to whatever best explains the votes, such as toxicity only in the language most LFs support.
_LABEL_WEIGHT = 10

# Weaker correlations are not modelled, because they could explain away the label itself.
_MIN_CORRELATION = 0.25


@dataclass(frozen=True)
class LabelModel:
    prior: float
    parents: np.ndarray  # parent index of each LF; a root LF is its own parent
    joint: (
        np.ndarray
    )  # P(votes of two LFs | label), indexed by [label, LF, vote, LF, vote]

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to vote patterns, each with a document count and a label (NaN if unknown).

        Known labels stay fixed. Unknown labels are initialised as positive if any LF fired, so the
        model can be fitted without labelled data. Strong votes retain a minimum confidence, since
        votes alone can't show whether LFs that always agree are correct.
        """
        posterior = np.where(votes.any(axis=1), 0.9, 0.0)
        min_posterior = np.where(
            (votes == N_VOTES - 1).any(axis=1), _STRONG_VOTE_CONFIDENCE, 0.0
        )
        counts = np.where(np.isnan(labels), counts, counts * _LABEL_WEIGHT)
        for _ in range(_ITERATIONS):
            model = cls._most_likely(
                votes, counts, np.where(np.isnan(labels), posterior, labels)
            )
            posterior = min_posterior + (1 - min_posterior) * model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_indices, votes, self.parents, parent_votes]
        parent_probs = self.joint[
            :, self.parents, parent_votes, self.parents, parent_votes
        ]
        conditional_probs = joint_probs / np.where(
            self.parents == lf_indices, 1, parent_probs
        )
        log_likelihoods = np.log(conditional_probs).sum(axis=2)
        log_odds = (
            log_likelihoods[1]
            - log_likelihoods[0]
            + np.log(self.prior / (1 - self.prior))
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    def firing_rates(self) -> np.ndarray:
        """Return each LF's firing rate given labels 0 and 1 (false and true positive rates)."""
        return 1 - np.einsum("yii->yi", self.joint[:, :, 0, :, 0])

    def correlations(self) -> np.ndarray:
        """Return the normalized mutual information of each LF pair, conditioned on the label."""
        return _normalized_mutual_information(self.joint, self.prior)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
    ) -> "LabelModel":
        n_lfs = votes.shape[1]
        one_hot = np.eye(N_VOTES)[votes].reshape(len(votes), n_lfs * N_VOTES)
        weights = np.stack([counts * (1 - soft_labels), counts * soft_labels])
        # Smooth with a fractional pseudo-document whose votes are independent and uniform.
        correction = np.kron(np.eye(n_lfs), np.eye(N_VOTES) * N_VOTES - 1)
        pair_counts = np.stack(
            [one_hot.T * w @ one_hot for w in weights]
        ) + _SMOOTHING * (1 + correction)
        totals = weights.sum(axis=1) + _SMOOTHING * N_VOTES**2
        joint = (pair_counts / totals[:, None, None]).reshape(
            2, n_lfs, N_VOTES, n_lfs, N_VOTES
        )
        prior = totals[1] / totals.sum()
        return cls(
            prior,
            _maximum_spanning_forest(_normalized_mutual_information(joint, prior)),
            joint,
        )


def _normalized_mutual_information(joint: np.ndarray, prior: float) -> np.ndarray:
    marginals = np.einsum("yiaia->yia", joint)
    pmi = np.log(
        np.maximum(joint, 1e-300) / np.einsum("yia,yjb->yiajb", marginals, marginals)
    )
    mutual_info = np.einsum("y,yiajb->ij", [1 - prior, prior], joint * pmi)
    return mutual_info / np.maximum.outer(
        mutual_info.diagonal(), mutual_info.diagonal()
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree with the weak edges pruned."""
    parents = np.zeros(len(weights), np.int64)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        frontier_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child] = parent if weights[parent, child] >= _MIN_CORRELATION else child
        visited[child] = True
    return parents
