"""Convert a batch of texts to flat arrays of words or letters. Null texts are treated as empty."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoterms.llm.batches import lengths_to_bounds
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_SEPARATOR = ord(" ")
MAX_NGRAM_LENGTH = 5

_NGRAM_HASH_MULTIPLIER = 0x9E3779B1


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = parts.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_bounds(is_word)[parts.offsets.to_numpy()],
    )


def extract_letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of lowercased letters and Unicode marks, along with the bounds of each text.

    One ``WORD_SEPARATOR`` follows each word. Texts are left-padded with separators so no n-gram spans two texts.
    """
    padding = MAX_NGRAM_LENGTH - 1
    padded = [f"{' ' * padding}{text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lowercase_table = np.full(code_points.max() + 1, WORD_SEPARATOR, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    codes = lowercase_table[code_points]
    bounds = lengths_to_bounds([len(text) for text in padded])
    keep_mask = is_letter_or_word_end(codes)
    keep_mask[bounds[:-1, None] + np.arange(padding)] = True
    positions = np.flatnonzero(keep_mask)
    return codes[positions], np.searchsorted(positions, bounds)


def is_letter_or_word_end(codes: np.ndarray) -> np.ndarray:
    """Return a mask that selects letters and the first separator after each word."""
    is_letter = codes != WORD_SEPARATOR
    return is_letter | np.roll(is_letter, 1)


def ngram_buckets(
    codes: np.ndarray, max_length: int, bits: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_length``, yield the hash bucket of the n-gram ending at each position."""
    hashes = np.zeros(len(codes), np.uint32)
    for shift in range(max_length):
        hashes ^= hashes >> 15
        hashes += np.roll(codes, shift)
        hashes *= np.uint32(_NGRAM_HASH_MULTIPLIER)
        yield hashes >> (32 - bits)


def ngram_bucket(ngram: str, bits: int) -> int:
    """Return the hash bucket of a single n-gram, consistent with :func:`ngram_buckets`."""
    hash_value = 0
    for letter in reversed(ngram):
        hash_value = (
            (hash_value ^ hash_value >> 15) + ord(letter)
        ) * _NGRAM_HASH_MULTIPLIER & 0xFFFFFFFF
    return hash_value >> (32 - bits)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
