"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO tagging.

Computation is vectorized across sequences: time step k processes the k-th token of every sequence that has one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hoopledger.llm.arrays import lengths_to_offsets
from hoopledger.llm.learning import run_adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Every sequence starts from an implicit OUTSIDE tag, and INSIDE cannot follow OUTSIDE.
_FORBIDDEN_TRANSITIONS = np.zeros((len(TAGS), len(TAGS)))
_FORBIDDEN_TRANSITIONS[OUTSIDE, INSIDE] = -np.inf


@dataclass(frozen=True)
class TokenSequences:
    """Flattened sequences: one array of token values per feature, and the length of each sequence (at least 1)."""

    features: Sequence[np.ndarray]
    lengths: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the token indices for each time step.

        Sequences are sorted longest first, so those active at one step are a prefix of those at the previous step.
        """
        starts = lengths_to_offsets(self.lengths)[
            np.argsort(-self.lengths, kind="stable")
        ]
        active_counts = len(starts) - np.cumsum(np.bincount(self.lengths))[:-1]
        return [
            starts[:num_active] + step
            for step, num_active in enumerate(active_counts.tolist())
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF. ``emissions`` holds one table per feature, with a row of tag weights per feature value."""

    transitions: np.ndarray
    emissions: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        cardinalities: Sequence[int],
        l2_penalty: float,
        steps: int,
    ) -> LinearChainCRF:
        """Minimize the mean negative log likelihood per sequence plus ``l2_penalty`` times half the squared weights."""
        model = cls(
            np.zeros(_FORBIDDEN_TRANSITIONS.shape),
            [np.zeros((count, len(TAGS))) for count in cardinalities],
        )
        parameters = [model.transitions, *model.emissions]

        def compute_gradients(rng: np.random.Generator) -> list[np.ndarray]:
            sequences, tags = batches[rng.integers(len(batches))]
            pairs = zip(model.gradients(sequences, tags), parameters)
            return [
                gradient / len(sequences.lengths) + l2_penalty * parameter
                for gradient, parameter in pairs
            ]

        run_adam(parameters, compute_gradients, steps, rate=0.2)
        return model

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding."""
        steps = sequences.steps()
        transitions = self.transitions + _FORBIDDEN_TRANSITIONS
        order = np.concatenate([np.zeros(0, int), *steps])
        # In time-major order, the tokens of a step and their predecessors are two contiguous slices.
        best_scores = self._scores(sequences).T.take(order, axis=1)
        offsets = lengths_to_offsets(list(map(len, steps))).tolist()
        step_slices = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(offsets, offsets[1:], offsets[2:])
        ]
        for prev, curr in step_slices:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        best_tags = best_scores.argmax(axis=0)
        for prev, curr in reversed(step_slices):
            best_tags[prev] = (
                best_scores[:, prev] + transitions.take(best_tags[curr], axis=1)
            ).argmax(axis=0)
        tags = np.empty_like(best_tags)
        tags[order] = best_tags
        return tags

    def gradients(
        self, sequences: TokenSequences, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Return negative log likelihood gradients: expected counts from forward-backward minus observed counts."""
        scores = self._scores(sequences)
        transitions = self.transitions + _FORBIDDEN_TRANSITIONS
        steps = sequences.steps()
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for tokens in steps[1:]:
            forward[tokens] += np.logaddexp.reduce(
                forward[tokens - 1, :, None] + transitions, axis=1
            )
        for tokens in reversed(steps[1:]):
            backward[tokens - 1] = np.logaddexp.reduce(
                transitions + (scores[tokens] + backward[tokens])[:, None], axis=2
            )
        backward -= np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)

        non_initial = np.setdiff1d(np.arange(len(tags)), steps[0])
        transition_grad = np.exp(
            forward[non_initial - 1, :, None]
            + transitions
            + (scores + backward)[non_initial, None]
        ).sum(axis=0)
        np.subtract.at(transition_grad, (tags[non_initial - 1], tags[non_initial]), 1)
        score_grad = np.exp(forward + backward) - np.eye(len(TAGS))[tags]
        transition_grad[OUTSIDE] += score_grad[steps[0]].sum(axis=0)
        return [
            transition_grad,
            *(
                np.column_stack(
                    [
                        np.bincount(feature, tag_grad, len(table))
                        for tag_grad in score_grad.T
                    ]
                )
                for feature, table in zip(sequences.features, self.emissions)
            ),
        ]

    def _scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return emission scores per token and tag, adding the start transition to each sequence's first token."""
        scores = np.zeros((sequences.lengths.sum(), len(TAGS)))
        for feature, table in zip(sequences.features, self.emissions):
            scores += table.take(feature, axis=0)
        scores[lengths_to_offsets(sequences.lengths)[:-1]] += (
            self.transitions + _FORBIDDEN_TRANSITIONS
        )[OUTSIDE]
        return scores
