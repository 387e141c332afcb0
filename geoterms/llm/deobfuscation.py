"""Restore words obfuscated with leetspeak, spacing or character repetition.

Obfuscation is modeled as a noisy channel. Each obfuscated span becomes a lattice whose arcs hold candidate decodings of
its characters and their channel probabilities. The Viterbi algorithm finds the most probable path under both the
channel model and a letter n-gram model of the corpus. Plain words have a single-path lattice and are left unchanged.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import Batches, split_batches
from geoterms.llm.passes import sum_partition_arrays
from geoterms.llm.texts import (
    MAX_NGRAM_LENGTH,
    is_letter_or_word_end,
    extract_letter_codes,
    ngram_bucket,
    ngram_buckets,
)
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Candidate letters for each leetspeak character.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " .-_*"

# Channel log probabilities (natural log) of a leetspeak substitution, an inserted separator, a repeated character, and
# a literal digit or symbol in the middle of a word.
_LEET_LOG = -1.0
_SEPARATOR_LOG = -0.5
_REPEAT_LOG = -2.0
_LITERAL_LOG = -7.0
_HASH_BITS = 20
_SMOOTHING = 20
_CACHE_SIZE = 200_000

_LETTER = r"[^\W\d_]"
_WORD_CHAR = r"(?:[^\W_]|[@$])"
_SPACED_OUT = (
    rf"{_WORD_CHAR}(?:[ .\-_*]{{1,2}}(?:{_WORD_CHAR}|!)(?!{_WORD_CHAR})){{2,}}(?<!!)"
)
_OBFUSCATION_MARKER = (
    rf"({_LETTER})(?:\1(?:\1|({_LETTER})\2({_LETTER})\3)|[0-9@]|\$(?!\$\$)|[!|+*._-]{{1,2}}{_WORD_CHAR})"
    rf"|[0-9@$]{_LETTER}"
)
# Trailing exclamation marks and longer trailing runs of symbols are treated as punctuation, not letters.
_WORD = rf"{_WORD_CHAR}(?:[^\W_]|[@$!|+*._-]{{1,3}}(?=[^\W_])|[@$]{{1,2}}(?![@$]))*"
_OBFUSCATED_WORD = re.compile(
    rf"(?<![\w@$])(?:{_SPACED_OUT}|(?=\w*?(?:{_OBFUSCATION_MARKER})){_WORD})"
)


def count_letter_ngrams(documents: DataFrame) -> np.ndarray:
    """Return hashed counts of the letter 1- to 5-grams in ``text``, with the total unigram count as the last element."""

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        for chunk in split_batches(batches):
            codes, _ = extract_letter_codes(chunk["text"])
            valid_mask = is_letter_or_word_end(codes)
            for buckets in ngram_buckets(codes, MAX_NGRAM_LENGTH, _HASH_BITS):
                np.add.at(counts, buckets[valid_mask], 1.0)
            counts[-1] += np.count_nonzero(valid_mask)

    return sum_partition_arrays(
        documents.select(F.col("text").cast("string")),
        accumulate_counts,
        ((1 << _HASH_BITS) + 1,),
    ).astype(np.float32)


class Deobfuscator:
    """Decodes text using the n-gram counts from :func:`count_letter_ngrams`. Create one instance per task."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self._counts = ngram_counts
        self._probability = lru_cache(_CACHE_SIZE)(self._interpolate)
        self._restored = lru_cache(_CACHE_SIZE)(self._restore_stretch)

    def restore(self, text: str) -> str:
        """Decode the obfuscated spans in ``text``. Spans that change are returned in lowercase."""
        return _OBFUSCATED_WORD.sub(lambda match: self._restored(match[0]), text)

    def best_path(self, lattice: list[list[tuple[str, float]]]) -> str:
        """Run Viterbi decoding. Each state is an n-gram context, and each path is a chain of backpointers."""
        states = {" ": (0.0, None)}
        for arcs in [*lattice, [(" ", 0.0)]]:
            next_states = {}
            for context, (score, path) in states.items():
                for output, channel_log_prob in arcs:
                    model_log_prob, next_context = self.follow(context, output)
                    next_score = score + channel_log_prob + model_log_prob
                    if (
                        next_context not in next_states
                        or next_score > next_states[next_context][0]
                    ):
                        next_states[next_context] = next_score, (output, path)
            states = next_states
        outputs, (_, (_, path)) = [], max(states.values(), key=lambda state: state[0])
        while path:
            output, path = path
            outputs.append(output)
        return "".join(reversed(outputs))

    def follow(self, context: str, output: str) -> tuple[float, str]:
        """Return the log probability of ``output`` given ``context``, and the new context. Non-letters end a word."""
        log_prob = 0.0
        for char in output:
            if char.isalpha():
                log_prob += math.log(self._probability(context + char))
                context = (context + char)[1 - MAX_NGRAM_LENGTH :]
            elif context != " ":
                log_prob += math.log(self._probability(context + " "))
                context = " "
        return log_prob, context

    def _restore_stretch(self, span: str) -> str:
        if not any(map(str.isalpha, span)):
            return span
        decoded = self.best_path(build_lattice(span.lower()))
        return span if decoded == span.lower() else decoded

    def _interpolate(self, ngram: str) -> float:
        """Return the conditional probability of an n-gram's last letter, interpolated with the lower-order estimate."""
        count = self._counts.item(ngram_bucket(ngram, _HASH_BITS))
        if len(ngram) == 1:
            return (count + 1) / (self._counts.item(-1) + _SMOOTHING)
        context_count = self._counts.item(ngram_bucket(ngram[:-1], _HASH_BITS))
        return (
            min(count, context_count) + _SMOOTHING * self._probability(ngram[1:])
        ) / (context_count + _SMOOTHING)


def build_lattice(span: str) -> list[list[tuple[str, float]]]:
    """Return the candidate decodings and their channel log probabilities for each run of identical characters."""
    lattice = []
    for char, run in groupby(span):
        run_length = len(list(run))
        is_plain = char.isalpha() or char in SEPARATORS
        arcs = [(char * run_length, 0.0 if is_plain and char != "*" else _LITERAL_LOG)]
        if char in SEPARATORS:
            arcs.append(("", _SEPARATOR_LOG))
        substitutions = LEET_SUBSTITUTIONS.get(char, "")
        candidates = (
            [(char, 0.0)]
            if char.isalpha()
            else [
                (letter, _LEET_LOG - math.log(len(substitutions)))
                for letter in substitutions
            ]
        )
        for letter, log_prob in candidates:
            if letter != char and run_length <= 2:
                arcs.append((letter * run_length, log_prob * run_length))
            arcs += [
                (letter * count, log_prob + _REPEAT_LOG * count)
                for count in (1, 2)
                if count < run_length
            ]
        lattice.append(arcs)
    return lattice
