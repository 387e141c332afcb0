"""Composable alignment of two tokenizations over a byte range.

A *shared boundary* is an offset at which a token of each vocabulary ends, and the tokens between two shared boundaries
form a *group*. A token belongs to the range it ends in. Tokens up to the range's first shared boundary form an open
prefix, since their group may have begun earlier. They are followed by closed groups and, after the last shared
boundary, an open suffix. Concatenating two adjacent fragments closes the group between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoterms.llm.batches import lengths_to_bounds
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.word_cache import WordCache
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = "<u4"
ID_BYTES = 4

# Matches a space after a complete non-whitespace UTF-8 character. Tokenizers start a new word there regardless of
# context. Characters that begin with C2, E1 9A, E2 or E3 80 are excluded, since some of them are whitespace.
_WORD_START = re.compile(
    rb"(?<=[!-~]) |(?<=[\xc3-\xdf].) |(?<=[\xe0\xe4-\xef]..|\xe1[^\x9a].|\xe3[^\x80].) |(?<=[\xf0-\xf4]...) ",
    re.DOTALL,
)


class Fragment(NamedTuple):
    """The token alignment of one byte range. The default instance is the identity for ``then``.

    Token ids and ``sizes`` (the two token counts of each closed group) are stored as ``ID_TYPE`` bytes. If the range
    has no shared boundary, ``sizes`` is None and all tokens are in the prefix. ``faithful`` is False if the tokens do
    not decode back to the original text.
    """

    a_prefix: bytes = b""
    b_prefix: bytes = b""
    a_ids: bytes = b""
    b_ids: bytes = b""
    sizes: bytes | None = None
    a_suffix: bytes = b""
    b_suffix: bytes = b""
    faithful: bool = True

    def then(self, other: Fragment) -> Fragment:
        """Concatenate this fragment with that of the next range. This operation is associative."""
        if not (self.faithful and other.faithful):
            return Fragment(faithful=False)
        if self.sizes is None:
            return other._replace(
                a_prefix=self.a_prefix + other.a_prefix,
                b_prefix=self.b_prefix + other.b_prefix,
            )
        a = self.a_suffix + other.a_prefix
        b = self.b_suffix + other.b_prefix
        if other.sizes is None:
            return self._replace(a_suffix=a, b_suffix=b)
        middle_sizes = np.array(
            [len(a) // ID_BYTES, len(b) // ID_BYTES], ID_TYPE
        ).tobytes()
        closed = (
            self.a_ids + a + other.a_ids,
            self.b_ids + b + other.b_ids,
            self.sizes + middle_sizes + other.sizes,
        )
        return Fragment(
            self.a_prefix, self.b_prefix, *closed, other.a_suffix, other.b_suffix
        )

    def groups(self) -> tuple[bytes, bytes, bytes]:
        """Return ``a_ids``, ``b_ids`` and ``sizes`` for a complete text, treating its start as a shared boundary."""
        complete = Fragment(sizes=b"").then(self)
        return complete.a_ids, complete.b_ids, complete.sizes or b""


class Aligner:
    """Aligns the output of two tokenizers within a task."""

    def __init__(self, vocab_a: Vocabulary, vocab_b: Vocabulary) -> None:
        self._words = WordCache([vocab_a, vocab_b], specials_as_text=True)

    def fragments(
        self, contexts: pa.Array, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Fragment]:
        """Yield the fragment for each binary context's range. Contexts must start with a space and hold whole words."""
        tokens, lossless = self._words.encode(contexts)
        a, b = (ids.values.to_numpy() for ids in tokens)
        a_ends, b_ends = (
            np.cumsum(lengths.take(ids))
            for lengths, ids in zip(self._words.token_lengths, (a, b))
        )
        context_offsets = lengths_to_bounds(
            pc.binary_length(contexts).to_numpy() * lossless
        )

        b_count_at = np.zeros(context_offsets[-1] + 1, np.int32)
        b_count_at[b_ends] = np.arange(1, len(b) + 1)
        a_boundary_indices = np.flatnonzero(b_count_at[a_ends])
        boundaries = a_ends[a_boundary_indices]
        token_offsets = np.column_stack(
            [a_boundary_indices + 1, b_count_at[boundaries]]
        ).astype(ID_TYPE)
        sizes = np.diff(token_offsets, axis=0)

        byte_ranges = context_offsets[:-1, None] + np.column_stack([starts, ends])
        spans = (
            np.searchsorted(offsets, byte_ranges, "right").tolist()
            for offsets in (a_ends, b_ends, boundaries)
        )
        for is_lossless, (a_from, a_to), (b_from, b_to), (first, stop) in zip(
            lossless, *spans
        ):
            if not is_lossless:
                yield Fragment(faithful=False)
            elif first == stop:
                yield Fragment(a[a_from:a_to].tobytes(), b[b_from:b_to].tobytes())
            else:
                (a_first, b_first), (a_last, b_last) = (
                    token_offsets[first].tolist(),
                    token_offsets[stop - 1].tolist(),
                )
                prefix, suffix = (a[a_from:a_first], b[b_from:b_first]), (
                    a[a_last:a_to],
                    b[b_last:b_to],
                )
                closed = a[a_first:a_last], b[b_first:b_last], sizes[first : stop - 1]
                yield Fragment(
                    *(part.tobytes() for part in (*prefix, *closed, *suffix))
                )


def split_byte_ranges(text: bytes, chunk_bytes: int) -> list[tuple[bytes, int, int]]:
    """Split a space-prefixed text every ``chunk_bytes``, returning each range's context and its start and end in it.

    A split point may fall inside a word or a character. It is skipped unless a word starts within ``chunk_bytes`` on
    both sides of it, because only whole words can be tokenized.
    """
    splits = [(0, 0, 0)]
    for offset in range(chunk_bytes, len(text), chunk_bytes):
        match_before, lookback = None, 1
        while match_before is None and lookback < chunk_bytes:
            lookback = min(16 * lookback, chunk_bytes)
            match_before = _WORD_START.search(text, offset - lookback, offset)
        match_after = _WORD_START.search(text, offset, offset + chunk_bytes)
        if match_before and match_after:
            splits.append((match_before.start(), offset, match_after.start()))
    splits.append((len(text),) * 3)
    return [
        (text[low:high], start - low, end - low)
        for (low, start, _), (_, end, high) in pairwise(splits)
    ]


def respects_word_boundaries(vocabulary: Vocabulary) -> bool:
    """Return True if no token spans a word boundary, so a context tokenizes the same as it does in the full text."""
    return not any(map(_WORD_START.search, vocabulary.token_bytes()))
