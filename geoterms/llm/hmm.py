"""A hidden Markov model over integer symbols, trained by Baum-Welch on a DataFrame of sequences.

Each task runs the scaled forward-backward algorithm (Rabiner, 1989), vectorized across sequences. Spark sums the
expected counts from all tasks, and the model is re-estimated from the totals.

Sequences are never split, so a long one is the only active sequence for most of its time steps. Each step is therefore
limited to a few array operations, and counts are accumulated over many steps at once.
"""

from __future__ import annotations

import logging
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    from_binary,
    coalesce_batches,
    segment_positions,
    run_bounds,
)
from geoterms.llm.passes import sum_partition_arrays
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

_log = logging.getLogger(__name__)

SYMBOL_TYPE = "<u2"

_CHUNK_BYTES = 4 << 20
# Counts are accumulated in blocks of about this many symbols, sized to fit in the CPU cache.
_BLOCK_SYMBOLS = 2048
_COUNT_BATCH_SYMBOLS = 1 << 17
# A step shrinks a vector by at most the smallest transition probability, so this many steps cannot underflow a double.
_STEPS_PER_RESCALING = 16
_INITIAL_FOLDS = 8
_INITIAL_SELF_TRANSITION_PROB = 0.95
_PRIOR_PER_SYMBOL = 0.25
_CONVERGENCE_TOLERANCE = 0.001


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities, indexed as ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood, over all state paths, of each sequence delimited by ``bounds``."""
        order, packed, step_bounds = _pack_sequences(
            symbols, bounds[:-1], np.diff(bounds)
        )
        return self._forward(packed, step_bounds)[1][
            np.argsort(order)
        ] + self._log10_peaks(symbols, bounds)

    def add_expected_counts(
        self, symbols: np.ndarray, bounds: np.ndarray, counts: np.ndarray
    ) -> float:
        """Update ``counts`` (stacked start, transition and emission rows) in place and return the log10 likelihood."""
        _, packed, step_bounds = _pack_sequences(symbols, bounds[:-1], np.diff(bounds))
        forward, log_likelihoods = self._forward(packed, step_bounds)
        states = len(self.start)
        emission = self._relative_emission()
        transition_t = self.transition.T.copy()
        ones = np.ones(states)
        message = np.empty((0, states))
        for first, last, block in reversed(_split_steps_into_blocks(step_bounds)):
            # Per position: the probability of all later symbols, given the next state and given the current state.
            next_backward, backward = np.empty((2, last - first, states))
            weights = emission.take(packed[first:last], axis=0)
            beliefs = forward[first:last]
            for step, start, stop in reversed(block):
                if (active_end := start + len(message)) < stop:
                    next_backward[active_end:stop], backward[active_end:stop] = 0, 1
                next_backward[start:active_end] = message
                message.dot(transition_t, out=backward[start:active_end])
                message = weights[start:stop] * backward[start:stop]
                if step % _STEPS_PER_RESCALING == 0:
                    message /= message.dot(ones)[:, None]
            beliefs *= (1 / (beliefs * backward).dot(ones))[:, None]
            counts[1 : states + 1] += beliefs.T @ next_backward * self.transition
            beliefs *= backward
        counts[0] += forward[: step_bounds[1]].sum(axis=0)
        for first in range(0, len(packed), _COUNT_BATCH_SYMBOLS):
            batch_slice = slice(first, first + _COUNT_BATCH_SYMBOLS)
            for state, posterior in enumerate(forward[batch_slice].T):
                counts[states + 1 :, state] += np.bincount(
                    packed[batch_slice], posterior, len(emission)
                )
        return log_likelihoods.sum() + self._log10_peaks(symbols, bounds).sum()

    def _forward(
        self, packed: np.ndarray, step_bounds: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled forward probabilities at every position and each sequence's relative log10 likelihood."""
        forward = self._relative_emission().take(packed, axis=0)
        ones = np.ones(len(self.start))
        belief = forward[: step_bounds[1]]
        log_likelihoods = np.zeros(step_bounds[1])
        belief *= self.start
        for step, (start, stop) in enumerate(
            pairwise([*step_bounds[1:], step_bounds[-1]])
        ):
            if (n_active := stop - start) < len(belief):
                log_likelihoods[n_active : len(belief)] += np.log10(
                    belief[n_active:].dot(ones)
                )
                belief = belief[:n_active]
            if step % _STEPS_PER_RESCALING == 0:
                scale = belief.dot(ones)
                log_likelihoods[:n_active] += np.log10(scale)
                belief /= scale[:, None]
            predicted = belief.dot(self.transition)
            belief = forward[start:stop]
            belief *= predicted
        return forward, log_likelihoods

    def _relative_emission(self) -> np.ndarray:
        """Return each symbol's emission probabilities divided by their maximum over states."""
        return self.emission / self.emission.max(axis=1, keepdims=True)

    def _log10_peaks(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.log10(self.emission.max(axis=1)).take(symbols), bounds[:-1]
        )


def baum_welch(
    sequences: DataFrame, frequencies: np.ndarray, *, states: int, passes: int = 20
) -> HiddenMarkovModel:
    """Train an HMM on every row of ``symbols``, a non-empty binary column of ``SYMBOL_TYPE``.

    Emissions are initialized by randomly perturbing the overall symbol ``frequencies``, which must be positive, and are
    smoothed towards them. A warm-up pass splits the rows into folds and updates the model after each, making as much
    progress as one full pass per fold. Training stops when a pass improves the log likelihood by at most 0.1%, or logs
    a warning if it has not converged after ``passes``.
    """
    unigram_probs = (frequencies / frequencies.sum())[:, None]

    def estimate_model(counts: np.ndarray) -> HiddenMarkovModel:
        emission = (
            counts[states + 1 :]
            + _PRIOR_PER_SYMBOL * len(unigram_probs) * unigram_probs
        )
        return _build_normalized_model(
            counts[0] + 1, counts[1 : states + 1] + 1, emission
        )

    initial_emission = unigram_probs * np.random.default_rng(0).gamma(
        4.0, size=(len(unigram_probs), states)
    )
    transition = (
        np.eye(states) * _INITIAL_SELF_TRANSITION_PROB
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    model = _build_normalized_model(np.ones(states), transition, initial_emission)
    prev_log_likelihood = -np.inf
    fold = F.pmod(F.xxhash64("symbols"), F.lit(_INITIAL_FOLDS))
    for fold_id, size in sorted(
        sequences.groupBy(fold).agg(F.sum(F.length("symbols"))).collect()
    ):
        counts, _ = _compute_expected_counts(
            sequences.filter(fold == fold_id).coalesce(1 + size // _CHUNK_BYTES), model
        )
        model = estimate_model(_INITIAL_FOLDS * counts)
    for iteration in range(passes):
        counts, log_likelihood = _compute_expected_counts(sequences, model)
        _log.info(
            "Baum-Welch pass %d started from a log10 likelihood of %.1f",
            iteration + 1,
            log_likelihood,
        )
        model = estimate_model(counts)
        if log_likelihood - prev_log_likelihood <= _CONVERGENCE_TOLERANCE * abs(
            log_likelihood
        ):
            return model
        prev_log_likelihood = log_likelihood
    _log.warning("the hidden Markov model has not settled after %d passes", passes)
    return model


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> tuple[np.ndarray, float]:
    model_bc = sequences.sparkSession.sparkContext.broadcast(tuple(model))

    def accumulate_counts(batches: Batches, sums: np.ndarray) -> None:
        add_counts = HiddenMarkovModel(*model_bc.value).add_expected_counts
        for chunk in coalesce_batches(batches, "symbols", _CHUNK_BYTES):
            sums[-1, 0] += add_counts(
                *from_binary(chunk["symbols"], SYMBOL_TYPE), sums[:-1]
            )

    n_symbols, states = model.emission.shape
    sums = sum_partition_arrays(
        sequences.select("symbols"),
        accumulate_counts,
        (1 + states + n_symbols + 1, states),
    )
    model_bc.destroy()
    return sums[:-1], sums[-1, 0]


def _build_normalized_model(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray
) -> HiddenMarkovModel:
    row_sums = transition.sum(axis=1, keepdims=True)
    return HiddenMarkovModel(
        start / start.sum(), transition / row_sums, emission / emission.sum(axis=0)
    )


def _pack_sequences(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the sequence order (longest first), the symbols in time-major layout and the bounds of each time step."""
    order = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    packed = symbols[
        starts[order][segment_positions(n_active)]
        + np.repeat(np.arange(len(n_active)), n_active)
    ]
    return order, packed.astype(np.intp), lengths_to_bounds(n_active).tolist()


def _split_steps_into_blocks(step_bounds: list[int]) -> list[tuple[int, int, list]]:
    """Return the bounds of each block of time steps, with each step's index and its bounds relative to the block."""
    blocks = []
    for low, high in pairwise(
        run_bounds(np.array(step_bounds[:-1]) // _BLOCK_SYMBOLS).tolist()
    ):
        offsets = [bound - step_bounds[low] for bound in step_bounds[low : high + 1]]
        blocks.append(
            (
                step_bounds[low],
                step_bounds[high],
                list(zip(range(low, high), offsets, offsets[1:])),
            )
        )
    return blocks
