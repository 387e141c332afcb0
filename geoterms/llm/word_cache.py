"""Batch tokenization with a per-task word cache. Most words repeat, so caching avoids tokenizing them again.

A *word* spans from one space that follows a visible character to the next such space. Byte-level and SentencePiece
tokens never cross these boundaries, so a word's tokenization does not depend on the surrounding text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoterms.llm.batches import lengths_to_bounds, from_binary, to_binary, to_lists
from geoterms.llm.encoders import Encoder, Vocabulary
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Large enough to amortize the scan over the cached words for each chunk.
CHUNK_BYTES = 2 << 20

_MOST_KEPT_BYTES = 8 << 20
_WORDS_PER_CALL = 64


def make_batch_encoder(
    vocabularies: Sequence[Vocabulary],
) -> Callable[[pa.Array], list[pa.Array]]:
    """Return a function that encodes texts to token ids for each vocabulary, matching :meth:`Vocabulary.encoder`."""
    if vocabularies and all(
        vocabulary.is_plain_byte_level() for vocabulary in vocabularies
    ):
        cache = WordCache(vocabularies)
        return lambda texts: cache.encode(texts.fill_null("").cast(pa.binary()))[0]
    encoders = [vocabulary.encoder() for vocabulary in vocabularies]
    return lambda texts: [
        _encode_individually(encoder, texts.fill_null("").to_pylist())
        for encoder in encoders
    ]


class WordCache:
    """A per-task cache of token ids by word. ``token_lengths`` holds each vocabulary's byte length per token id."""

    def __init__(
        self, vocabularies: Sequence[Vocabulary], *, specials_as_text: bool = False
    ) -> None:
        self._spellers = [
            _WordEncoder(vocabulary, specials_as_text) for vocabulary in vocabularies
        ]
        self.token_lengths = [encoder.lengths for encoder in self._spellers]
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Encode binary texts, returning token ids per vocabulary and a mask of the texts that round-trip in all.

        Texts that fail to round-trip get no ids. A leading space is stripped for tokenizers that add their own.
        """
        data, bounds = from_binary(texts, "u1")
        is_word_start = np.append(_follows_word(data)[:-1] & (data == ord(" ")), True)
        # A trailing space must not start a word: a tokenizer that adds its own prefix space would get empty input.
        is_word_start[bounds[1:] - 1] = False
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words, offsets = self._numbers_of(
            to_binary(data, word_bounds)
        ), np.searchsorted(word_bounds, bounds)
        lossless = (
            np.diff(
                np.searchsorted(np.flatnonzero(~self._is_faithful.take(words)), offsets)
            )
            == 0
        )
        words, offsets = words[
            np.repeat(lossless, np.diff(offsets))
        ], lengths_to_bounds(np.diff(offsets) * lossless)
        ids_by_word = (ids.take(words) for ids in self._ids)
        return [
            to_lists(ids.values, ids.offsets.to_numpy()[offsets]) for ids in ids_by_word
        ], lossless

    def _forget_words(self) -> None:
        self._words, self._is_faithful = pa.array([], pa.binary()), np.zeros(0, bool)
        self._ids = [pa.array([], pa.list_(pa.uint32()))] * len(self._spellers)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any misses."""
        if self._words.nbytes > _MOST_KEPT_BYTES:
            self._forget_words()
        encoded = words.dictionary_encode()
        # It is cheaper to hash the smaller set (this batch's words) and probe it with the larger one (the cache).
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        if len(cache_misses := encoded.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._learn(cache_misses)
        return cache_indices.take(encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache words, batching tokenizer calls wherever concatenation preserves word boundaries."""
        data, bounds = from_binary(words, "u1")
        forced_splits = np.flatnonzero(
            ~_follows_word(data)[bounds[:-1]] | (data[bounds[:-1]] != ord(" "))
        )
        batch_bounds = np.union1d(
            forced_splits, np.arange(len(words), 0, -_WORDS_PER_CALL)
        )
        ids, lossless = zip(
            *(encoder.encode(data, bounds, batch_bounds) for encoder in self._spellers)
        )
        self._words = pa.concat_arrays([self._words, words])
        self._is_faithful = np.append(self._is_faithful, np.all(lossless, axis=0))
        self._ids = [pa.concat_arrays(pair) for pair in zip(self._ids, ids)]


class _WordEncoder:
    def __init__(self, vocabulary: Vocabulary, specials_as_text: bool) -> None:
        self._encoder = vocabulary.encoder(specials_as_text=specials_as_text)
        self._spellings = pa.array(vocabulary.token_bytes(), pa.binary())
        self._adds_space = (
            self._spellings[self._encoder("a")[0]].as_py().startswith(b" ")
        )
        self.lengths = pc.binary_length(self._spellings).to_numpy()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, batch_bounds: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids of each word and whether they round-trip to the original bytes.

        ``bounds`` delimits the words, and ``batch_bounds`` groups them into tokenizer calls.
        """
        texts = to_binary(data, bounds[batch_bounds])
        strings = [
            text[self._adds_space :].decode(errors="replace")
            for text in texts.to_pylist()
        ]
        encoded = _encode_individually(self._encoder, strings)
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                encoded.offsets, self._spellings.take(encoded.values)
            ),
            b"",
        )
        round_trips = pc.equal(decoded, texts)
        lossless = np.repeat(round_trips, np.diff(batch_bounds))
        if len(
            retry_bounds := np.union1d(batch_bounds, np.flatnonzero(~lossless))
        ) > len(batch_bounds):
            return self.encode(data, bounds, retry_bounds)
        ids = encoded.filter(round_trips).flatten()
        word_ends = lengths_to_bounds(np.diff(bounds) * lossless)
        return (
            to_lists(
                ids,
                np.searchsorted(np.cumsum(self.lengths.take(ids)), word_ends, "right"),
            ),
            lossless,
        )


def _encode_individually(encoder: Encoder, texts: list[str]) -> pa.Array:
    ids_by_text = [encoder(text) for text in texts]
    return to_lists(
        np.concatenate(ids_by_text),
        lengths_to_bounds([len(ids) for ids in ids_by_text]),
    )


def _follows_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end, that follow a one- or two-byte non-whitespace character."""
    mask = np.append(False, (data > 0x20) & (data < 0x7F))
    mask[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >> 6 == 0b10)
    return mask
