"""Task-local, per-batch computations for a hidden Markov model over integer symbols.

The forward-backward recursions are scaled at every step (Rabiner, "A Tutorial on Hidden Markov
Models", 1989), so they are exact for sequences of any length. A batch's sequences are sorted
longest first and processed together, so each step is a few matrix operations on the active ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


class SequenceBatch:
    """Non-empty sequences packed in time-major order, so each step's symbols are contiguous."""

    def __init__(self, sequences: Sequence[np.ndarray]):
        self.size = len(sequences)
        symbols = np.concatenate(sequences)
        lengths = np.array(list(map(len, sequences)))
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = self.size - np.cumsum(np.bincount(lengths))[:-1]
        bounds = np.concatenate([[0], np.cumsum(active_counts)])
        step = np.repeat(np.arange(len(active_counts)), active_counts)
        self._bounds = bounds
        self.sequence = longest_first[np.arange(len(step)) - bounds[step]]
        self.symbols = symbols[
            (np.cumsum(lengths) - lengths)[self.sequence] + step
        ].astype(np.intp)

    def steps(self) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each time step's symbols."""
        return pairwise(map(int, self._bounds))


@dataclass(frozen=True, eq=False)
class HiddenMarkovModel:
    """HMM parameters: ``start[state]``, ``transitions[from, to]`` and ``emissions[symbol, state]``.

    Expected counts for all three are stacked in one matrix so they can be summed across batches.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with sticky transitions and randomly perturbed symbol frequencies per state.

        Nearly identical states would start training near a saddle point and slow convergence.
        """
        rng = np.random.default_rng(seed)
        emissions = frequencies[:, None] * rng.gamma(
            4, size=(len(frequencies), num_states)
        )
        transitions = 0.999 * np.eye(num_states) + 0.001 / num_states
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emission_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step, adding ``emission_prior`` to every state's symbol counts."""
        num_states = counts.shape[1]
        state_probs = counts[: num_states + 1] + 1 / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emissions = counts[num_states + 1 :] + emission_prior[:, None]
        return cls(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))

    def log_likelihoods(self, batch: SequenceBatch) -> np.ndarray:
        """Return each sequence's natural log-likelihood, marginalized over all state paths."""
        return np.bincount(batch.sequence, np.log(self._forward(batch)), batch.size)

    def expected_counts(self, batch: SequenceBatch) -> tuple[np.ndarray, float]:
        """Run the E-step and return the batch's expected counts and log-likelihood."""
        num_states = len(self.start)
        posterior = np.empty((len(batch.symbols), num_states))
        scales = self._forward(batch, posterior)
        transition_weights = np.zeros((num_states, num_states))
        backward = np.ones((batch.size, num_states))
        for (prev_start, _), (start, end) in reversed(list(pairwise(batch.steps()))):
            num_active = end - start
            weighted_backward = self.emissions.take(batch.symbols[start:end], axis=0)
            weighted_backward *= backward[:num_active]
            weighted_backward /= scales[start:end, None]
            prev_posterior = posterior[prev_start : prev_start + num_active]
            transition_weights += prev_posterior.T @ weighted_backward
            prev_posterior *= np.matmul(
                weighted_backward, self.transitions.T, out=backward[:num_active]
            )
        emission_counts = [
            np.bincount(batch.symbols, weights, len(self.emissions))
            for weights in posterior.T
        ]
        start_counts = posterior[: batch.size].sum(axis=0)
        counts = np.vstack(
            [
                start_counts,
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )
        return counts, float(np.log(scales).sum())

    def _forward(
        self, batch: SequenceBatch, filtered: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the forward pass and return each symbol's probability given the preceding symbols.

        If provided, ``filtered`` is filled in place with the filtered state probabilities.
        """
        scales = np.empty(len(batch.symbols))
        ones = np.ones(len(self.start))
        predicted = np.tile(self.start, (batch.size, 1))
        for start, end in batch.steps():
            joint = self.emissions.take(batch.symbols[start:end], axis=0)
            joint *= predicted[: end - start]
            joint /= np.matmul(joint, ones, out=scales[start:end])[:, None]
            predicted = joint @ self.transitions
            if filtered is not None:
                filtered[start:end] = joint
        return scales
