"""Hidden Markov model over integer symbols, with the Baum-Welch E-step and M-step and the forward algorithm."""

import math
from dataclasses import dataclass

import numpy as np

from flowtable.llm.arrays import PackedSequences, lengths_to_offsets

# Training uses every symbol, split into windows of this length so that each step processes thousands of windows.
TRAINING_WINDOW = 128
# Beyond this many symbols, too few sequences in a batch are still active to vectorise efficiently.
_HEAD_SYMBOLS = 2048
# Pseudo-observations per symbol, which smooth its state distribution towards the overall state occupancy.
_PRIOR_OBSERVATIONS = 2.0
_PRIOR_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``initial[state]``, ``transitions[state, next state]`` and ``emissions[state, symbol]``.

    ``occupancy`` is the fraction of all symbols emitted by each state.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    occupancy: np.ndarray

    @classmethod
    def start(
        cls, symbol_counts: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with high self-transition probabilities and randomly perturbed symbol frequencies."""
        rng = np.random.default_rng(seed)
        uniform = np.full(states, 1 / states)
        transitions = 0.8 * np.eye(states) + 0.2 * rng.dirichlet(
            np.ones(states), states
        )
        perturbed_counts = (symbol_counts + _PRIOR_COUNT) * rng.lognormal(
            size=(states, len(symbol_counts))
        )
        return cls(uniform, transitions, _normalize(perturbed_counts), uniform)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate the model from ``expected_counts`` summed over all sequences (M-step)."""
        states = counts.shape[1]
        initial = counts[0]
        transitions = counts[1 : states + 1]
        emitted = counts[states + 1 :].T
        occupancy = _normalize(emitted.sum(axis=1) + _PRIOR_COUNT)
        symbol_counts = emitted.sum(axis=0)
        state_given_symbol = (emitted + _PRIOR_OBSERVATIONS * occupancy[:, None]) / (
            symbol_counts + _PRIOR_OBSERVATIONS
        )
        # Good-Turing smoothing: unseen symbols get about the same total probability mass as symbols seen once.
        pseudocount = (np.count_nonzero(symbol_counts.round() == 1) + 1) / len(
            symbol_counts
        )
        emissions = _normalize(state_given_symbol * (symbol_counts + pseudocount))
        return cls(
            _normalize(initial + _PRIOR_COUNT),
            _normalize(transitions + _PRIOR_COUNT),
            emissions,
            occupancy,
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute forward-backward expected counts for non-empty sequences (E-step), with one column per state.

        Row 0 holds initial state counts, followed by a transition row per source state and an emission row per symbol.
        """
        window_lengths, is_first_window = _split_into_windows(lengths)
        packed = PackedSequences(window_lengths)
        observations = [symbols[positions] for positions in packed]
        is_first_window = is_first_window[packed.order]
        transitions = self.transitions.astype(np.float32)
        emissions = self.emissions.astype(np.float32)

        posteriors, likelihoods = [], []
        predicted = np.where(
            is_first_window, self.initial[:, None], self.occupancy[:, None]
        ).astype(np.float32)
        for step_symbols in observations:
            likelihood = emissions.take(step_symbols, axis=1)
            predicted = predicted[:, : len(step_symbols)]
            likelihood /= (predicted * likelihood).sum(axis=0)
            posteriors.append(predicted * likelihood)
            likelihoods.append(likelihood)
            predicted = transitions.T @ posteriors[-1]

        transition_weights = np.zeros(transitions.shape)
        for step in range(len(observations) - 2, -1, -1):
            next_likelihood = likelihoods.pop()
            num_active = next_likelihood.shape[1]
            beta = transitions @ next_likelihood
            transition_weights += posteriors[step][:, :num_active] @ next_likelihood.T
            posteriors[step][:, :num_active] *= beta
            likelihoods[step][:, :num_active] *= beta

        flat_symbols = np.concatenate(observations).astype(np.intp)
        num_symbols = emissions.shape[1]
        emitted = np.array(
            [
                np.bincount(flat_symbols, row, num_symbols)
                for row in np.concatenate(posteriors, axis=1)
            ]
        )
        initial_counts = posteriors[0][:, is_first_window].sum(axis=1, dtype=np.float64)
        return np.vstack(
            [initial_counts, transition_weights * self.transitions, emitted.T]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each full sequence, marginalised over all state paths.

        The forward recursion is linear, so the tail of a long sequence can be split into windows that are evaluated in
        parallel from every state. Applying the resulting transfer matrices in order gives the same likelihood.
        """
        head_lengths = np.minimum(lengths, _HEAD_SYMBOLS)
        tail_lengths = lengths - head_lengths
        long_rows = np.flatnonzero(lengths > head_lengths)
        in_head = np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([head_lengths, tail_lengths]).ravel(),
        )
        log_probs, predicted = self._forward(
            symbols[in_head], head_lengths, self.initial[None]
        )
        if len(long_rows):
            window_lengths, is_first_window = _split_into_windows(
                tail_lengths[long_rows]
            )
            log_scales, matrices = self._forward(
                symbols[~in_head], window_lengths, np.eye(len(self.initial))
            )
            for row, log_scale, matrix in zip(
                long_rows[np.cumsum(is_first_window) - 1], log_scales, matrices
            ):
                next_weights = predicted[row] @ matrix
                scale = next_weights.sum()
                log_probs[row] += log_scale + math.log10(scale)
                predicted[row] = next_weights / scale
        return log_probs

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray, initial: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward algorithm from every row of ``initial``, rescaling at each step to prevent underflow.

        For each sequence, return the sum of its log10 scale factors and the next-state weights per initial row.
        """
        packed = PackedSequences(lengths)
        emissions_by_symbol = np.ascontiguousarray(self.emissions.T)
        scales = np.empty(len(symbols))
        ones = np.ones(initial.size)
        predicted = np.tile(initial, (len(lengths), 1, 1))
        for positions in packed:
            active = predicted[: len(positions)]
            alpha = (
                active * emissions_by_symbol.take(symbols[positions], axis=0)[:, None]
            )
            scales[positions] = scale = alpha.reshape(len(positions), -1) @ ones
            next_weights = alpha.reshape(-1, len(self.initial)) @ self.transitions
            np.divide(
                next_weights.reshape(active.shape), scale[:, None, None], out=active
            )
        log_scales = np.add.reduceat(
            np.log10(scales, out=scales), lengths_to_offsets(lengths)[:-1]
        )
        return log_scales, predicted[np.argsort(packed.order)]


def _split_into_windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into windows, returning the window lengths and a mask of each sequence's first window."""
    offsets = lengths_to_offsets((lengths - 1) // TRAINING_WINDOW + 1)
    window_lengths = np.full(offsets[-1], TRAINING_WINDOW)
    is_first_window = np.zeros(offsets[-1], bool)
    window_lengths[offsets[1:] - 1] = (lengths - 1) % TRAINING_WINDOW + 1
    is_first_window[offsets[:-1]] = True
    return window_lengths, is_first_window


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
