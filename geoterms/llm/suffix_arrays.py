"""The suffix array of one shard, by induced sorting (Nong, Zhang and Chan, 2009), and its permuted common prefixes
(Kärkkäinen, Manzini and Puglisi, 2009).

Induced sorting scans an array while it fills slots further on. Whatever lies before the first empty slot is final, so
the scan takes all of that in one step, and NumPy does the work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoterms.llm.batches import from_binary, segment_positions, ranges, run_bounds
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NONE = -1
_STEP_BITS = 15
_STEP = 1 << _STEP_BITS


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a text of small non-negative integers, in ascending order."""
    if len(text) < 2:
        return np.zeros(len(text), np.int32)
    smaller = _classify_suffixes(text)
    is_leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    leftmost = np.flatnonzero(is_leftmost)
    if len(leftmost) > 1:
        by_symbol = (
            np.sort(text[leftmost].astype(np.int64) << 32 | leftmost) & 0xFFFFFFFF
        )
        by_substring = _induced_sort(text, smaller, by_symbol)
        order = (np.cumsum(is_leftmost, dtype=np.int32) - 1)[
            by_substring.compress(is_leftmost[by_substring])
        ]
        names = _rank_lms_substrings(text, leftmost, order)
        leftmost = leftmost[
            order if names[order[-1]] == len(order) - 1 else build_suffix_array(names)
        ]
    return _induced_sort(text, smaller, leftmost)


def build_permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each place of a text of bytes, how many its suffix shares with the one before it in ``suffixes``.

    Where both follow the same byte, that is one less than at the place before, so only the others are compared.
    """
    size = len(text)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    differs = (
        (text[previous - 1] != np.roll(text, 1)) | (previous == 0) | (previous == size)
    )
    differs[:1] = True
    places = np.flatnonzero(differs)
    others = previous[places]
    reach = np.zeros(size, np.int32)
    reach[places] = places + _common_prefix_lengths(
        text, places, others, size - np.maximum(places, others)
    )
    return np.maximum.accumulate(reach) - np.arange(size, dtype=np.int32)


def find_first_equal_windows(strings: pa.Array, length: int) -> np.ndarray:
    """Number the windows of ``length`` bytes in some binary strings. For each, the number of the first that equals it.

    Equal strings share their place in the text that is sorted.
    """
    distinct = strings.dictionary_encode()
    (text, bounds), entries = (
        from_binary(distinct.dictionary, "u1"),
        distinct.indices.to_numpy(),
    )
    suffixes = build_suffix_array(text)
    opens_class = build_permuted_lcp_array(text, suffixes) < length
    classes = np.empty(len(text), np.int32)
    classes[suffixes] = np.cumsum(opens_class[suffixes], dtype=np.int32) - 1
    classes = classes[ranges(bounds[entries], np.diff(bounds)[entries] - length + 1)]
    first = np.full(len(text), len(classes), np.int32)
    np.minimum.at(first, classes, np.arange(len(classes), dtype=np.int32))
    return first[classes]


def read_machine_words(text: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The machine word that starts at each byte, and at the end. Bytes beyond the end are zero."""
    return np.ndarray(text.nbytes + 1, dtype, text.tobytes() + bytes(8), strides=1)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """The class of each suffix. The last one is greater than the empty suffix after it."""
    runs = run_bounds(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(runs))


def _induced_sort(
    text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray
) -> np.ndarray:
    """From an order of the leftmost smaller suffixes, that of the greater ones, and from theirs that of all."""
    upwards = _induce_pass(text, ~smaller, leftmost)
    greater = upwards.compress(~smaller[upwards])
    return _induce_pass(text.max() - text, smaller, greater[::-1])[::-1]


def _induce_pass(text: np.ndarray, wanted: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort the ``wanted`` suffixes in among sorted ``seeds``. Each joins its bucket once its successor is passed."""
    symbols = int(text.max()) + 1
    seed_symbols = text[seeds]
    free, seeded = (
        np.bincount(part, minlength=symbols)
        for part in (text.compress(wanted), seed_symbols)
    )
    limits = np.cumsum(free + seeded) - seeded
    heads = limits - free
    slots = np.empty(limits[-1] + seeded[-1], np.int32)
    taken = bytearray(len(slots) + 1)
    is_taken = np.frombuffer(taken, bool)
    counting = np.arange(_STEP)
    runs = None
    # For each suffix, the bucket that its predecessor is still to join.
    due = np.full(len(text) + 1, _NONE, np.min_scalar_type(-symbols - 1))
    due[1:] += (text.astype(due.dtype) + 1) * wanted

    def put(places: np.ndarray | slice, suffixes: np.ndarray) -> None:
        slots[places], is_taken[places] = suffixes, True

    def pass_over(suffixes: np.ndarray) -> None:
        buckets = due.take(suffixes)
        inducing = (buckets != _NONE).nonzero()[0]
        keys = buckets[inducing].astype(np.int64) << _STEP_BITS | inducing
        keys.sort()
        buckets = keys >> _STEP_BITS
        steps = counting[: len(keys)]
        places = np.maximum.accumulate(heads[buckets] - steps) + steps
        heads[buckets] = places + 1
        put(places, suffixes[keys & _STEP - 1] - 1)

    put(np.cumsum(free)[seed_symbols] + np.arange(len(seeds)), seeds)
    pass_over(np.array([len(text)]))
    start = 0
    while start < len(slots):
        end = taken.find(0, start)
        bucket = text[slots[start]]
        if heads[bucket] == end < limits[bucket]:
            # Only runs of the bucket's own symbol are missing. Taking them at once spares a step for each repetition.
            runs = run_bounds(text) if runs is None else runs
            last = slots[start:end].compress(due[slots[start:end]] == bucket)
            repetitions = last - runs[np.searchsorted(runs, last, "right") - 1]
            back = segment_positions(repetitions)
            successors = (np.repeat(last, repetitions) - back)[
                np.argsort(back, kind="stable")
            ]
            put(slice(end, limits[bucket]), successors - 1)
            due[successors], heads[bucket] = _NONE, limits[bucket]
            continue
        for step in range(start, end, _STEP):
            pass_over(slots[step : min(step + _STEP, end)])
        start = end
    return slots


def _rank_lms_substrings(
    text: np.ndarray, leftmost: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """The rank of each substring from one leftmost smaller suffix to the next, given their ``order``."""
    starts = leftmost[order] * text.itemsize
    # The last substring runs into the end of the text, so it equals no other.
    sizes = np.append(np.diff(leftmost) + 1, 0)[order] * text.itemsize
    alike = np.flatnonzero(sizes[1:] == sizes[:-1])
    is_new = np.ones(len(order), bool)
    is_new[alike + 1] = (
        _common_prefix_lengths(text, starts[alike], starts[alike + 1], sizes[alike])
        < sizes[alike]
    )
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return names


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """How many bytes agree from each pair of byte offsets on, up to its limit. Strides grow as pairs drop out."""
    words = read_machine_words(text)
    agreed = np.zeros(len(left), np.int64)
    for first in range(0, len(left), _STEP):
        pairs, depth = np.arange(first, min(first + _STEP, len(left))), 0
        while len(pairs):
            offsets = (
                depth
                + 8 * np.arange(1 + min(depth // 8, _STEP // 4 // len(pairs)))[:, None]
            )
            depth = offsets[-1, 0] + 8
            one, other = (
                words[np.minimum(side[pairs] + offsets, text.nbytes)]
                for side in (left, right)
            )
            difference = one ^ other
            equal = np.bitwise_count(~difference & (difference - 1)) >> 3
            reached = np.where(equal < 8, offsets + equal, depth).min(axis=0)
            agreed[pairs] = reached
            pairs = pairs.compress((reached == depth) & (limits[pairs] > depth))
    return np.minimum(agreed, limits)
