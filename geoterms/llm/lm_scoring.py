"""Score documents by their log probability under a hidden Markov language model.

Each frequent word has a dedicated HMM symbol. Every other word is emitted as its class, a hash of its suffix, and its
probability within that class comes from its exact count with add-one smoothing. The model therefore covers the full
vocabulary, which stays in a table that grows with the corpus, while the broadcast data has a bounded size. Broadcasting
the counts of the most frequent words also removes the hot keys from the join that looks up the remaining counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches,
    from_binary,
    segment_sums,
    to_binary,
    to_lists,
)
from geoterms.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from geoterms.llm.passes import limit_batch_bytes, stage_to_parquet
from geoterms.llm.texts import TokenizedTexts, split_words
from geoterms.operators.joins import salted_join
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

# End-of-text token. Words are never empty, so it cannot collide with one.
_END = ""
_CLASSES = 1024
_ENDING_LETTERS = 3
_LEAST_COUNT_FOR_SYMBOL = 5
# Together, these limit the broadcast of common words to 8 MiB of text.
_COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 32
_TEXT_CHUNK_BYTES = 4 << 20
_ENCODED = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, symbols BINARY, rare_words ARRAY<STRING>,"
    " common_known BIGINT, common_log DOUBLE, class_log DOUBLE"
)


class _Lexicon(NamedTuple):
    """The most frequent ``words`` by descending count. The first ``own_symbols`` get symbol ids after the class ids."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    class_totals: np.ndarray


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    *,
    states: int = 8,
    passes: int = 20,
    word_symbols: int = 32_768,
) -> DataFrame:
    """Train on the ``doc_id`` and ``text`` rows where ``held_out`` is not true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null text is treated as
    empty. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` under a unigram model with add-one smoothing, and
    ``score`` under the HMM.

    Each row is counted and scored independently and without truncation, even if its id is null or duplicated. With no
    training rows, every token is unknown and ``base_score`` is 0. Up to ``word_symbols`` words get their own emission
    probability per state. A warning is logged if training has not converged after ``passes`` iterations.
    """
    if not 0 <= word_symbols <= np.iinfo(SYMBOL_TYPE).max - _CLASSES or states < 1:
        raise ValueError("states must be positive, and word_symbols at most 64,511")
    limit_batch_bytes(documents.sparkSession)
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        is_held_out.alias("held_out"),
        F.col("text").cast("string"),
    )
    partial_counts = (
        texts.filter(~F.col("held_out"))
        .select("text")
        .mapInArrow(_count_words, "word STRING, count BIGINT")
    )
    counts = stage_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    lexicon, train_tokens, vocabulary_size = _build_lexicon(counts, word_symbols)

    sc = documents.sparkSession.sparkContext
    broadcast_lexicon = sc.broadcast(tuple(lexicon))
    encoded = texts.mapInArrow(
        lambda batches: _encode(batches, _Lexicon(*broadcast_lexicon.value)), _ENCODED
    )
    encoded = stage_to_parquet(
        encoded.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )
    symbol_counts = np.concatenate(
        [lexicon.class_totals, lexicon.counts[: lexicon.own_symbols] + 1]
    )
    model = baum_welch(
        encoded.filter(~F.col("held_out")), symbol_counts, states=states, passes=passes
    )
    broadcast_model = sc.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score_sequences(sequences: pa.Array) -> pa.Array:
        log10_likelihoods = HiddenMarkovModel(*broadcast_model.value).log10_likelihoods
        chunks = split_batches(
            [pa.record_batch({"symbols": sequences})], "symbols", _TEXT_CHUNK_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    log10_likelihoods(*from_binary(chunk["symbols"], SYMBOL_TYPE))
                    for chunk in chunks
                ]
            )
        )

    rare_stats = salted_join(
        encoded.select("row", F.explode("rare_words").alias("word")), counts, ["word"]
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("log")
    )
    scored = encoded.withColumn("symbol_log", score_sequences("symbols")).drop(
        "symbols", "rare_words"
    )
    rare_log_sum = F.zeroifnull("log")
    log_normalizer = F.log10(F.lit(train_tokens + vocabulary_size + 1))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common_known") + F.zeroifnull("known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_log") + rare_log_sum - F.col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (F.col("symbol_log") + F.col("class_log") + rare_log_sum).alias("score"),
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    vocabulary, ids, bounds = split_words(texts)
    vocabulary_with_end = pa.concat_arrays(
        [vocabulary, pa.array([_END], vocabulary.type)]
    )
    return TokenizedTexts(
        vocabulary_with_end,
        np.insert(ids, bounds[1:], len(vocabulary)),
        bounds + np.arange(len(bounds)),
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, limit=_TEXT_CHUNK_BYTES):
        tokens = _tokens(chunk["text"])
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.ids)}
        )


def _classify_words(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_ENDING_LETTERS).dictionary_encode()
    class_ids = [
        zlib.crc32(suffix.encode()) % _CLASSES
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(class_ids, np.int64)[suffixes.indices.to_numpy()]


def _build_lexicon(counts: DataFrame, word_symbols: int) -> tuple[_Lexicon, int, int]:
    """Return the lexicon to broadcast, the number of training tokens, and the vocabulary size."""
    word_class = F.crc32(F.right("word", F.lit(_ENDING_LETTERS))) % _CLASSES
    class_stats = counts.groupBy(word_class).agg(F.sum("count"), F.count("*")).collect()
    class_ids, token_counts, distinct_counts = (
        np.array(class_stats, np.int64).reshape(-1, 3).T
    )

    common_words = _select_most_frequent_words(
        counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    )
    words = common_words["word"].combine_chunks()
    common_counts = common_words["count"].to_numpy()
    n_word_symbols = min(
        word_symbols, int(np.count_nonzero(common_counts >= _LEAST_COUNT_FOR_SYMBOL))
    )
    # A class total sums the smoothed counts of its words that have no dedicated symbol, plus one for unknown words.
    class_totals = 1 + np.bincount(class_ids, token_counts + distinct_counts, _CLASSES)
    class_totals = class_totals - np.bincount(
        _classify_words(words[:n_word_symbols]),
        common_counts[:n_word_symbols] + 1,
        _CLASSES,
    )
    return (
        _Lexicon(words, common_counts, n_word_symbols, class_totals),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _select_most_frequent_words(counts: DataFrame) -> pa.Table:
    """Return the words in the top frequency buckets that together fit in ``_COMMON_WORDS``, by descending count."""
    bucket = F.floor(4 * F.log2("count"))
    buckets, sizes = (
        np.array(
            sorted(counts.groupBy(bucket).count().collect(), reverse=True), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    common_words = counts.filter(
        bucket.isin(buckets[np.cumsum(sizes) <= _COMMON_WORDS].tolist())
    ).toArrow()
    return common_words.sort_by([("count", "descending"), ("word", "ascending")])


def _encode(batches: Batches, lexicon: _Lexicon) -> Iterator[pa.RecordBatch]:
    """Yield each text's HMM symbols, its rare words, and the log sums that can be computed from the lexicon alone."""
    for chunk in split_batches(batches, limit=_TEXT_CHUNK_BYTES):
        vocabulary, ids, bounds = _tokens(chunk["text"])
        ranks = (
            pc.index_in(vocabulary, lexicon.words)
            .fill_null(len(lexicon.words))
            .to_numpy()
        )
        log_counts = np.log10(np.append(lexicon.counts, 0)[ranks] + 1)
        class_ids = _classify_words(vocabulary)
        has_symbol = ranks < lexicon.own_symbols
        is_rare = (ranks == len(lexicon.words))[ids]
        in_class_log_probs = np.where(
            has_symbol, 0, log_counts - np.log10(lexicon.class_totals)[class_ids]
        )
        rare_bounds = lengths_to_bounds(is_rare)[bounds]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.diff(bounds),
                "symbols": to_binary(
                    np.where(has_symbol, _CLASSES + ranks, class_ids).astype(
                        SYMBOL_TYPE
                    )[ids],
                    bounds,
                ),
                "rare_words": to_lists(vocabulary.take(ids[is_rare]), rare_bounds),
                "common_known": np.diff(bounds - rare_bounds),
                "common_log": segment_sums(log_counts[ids], bounds),
                "class_log": segment_sums(in_class_log_probs[ids], bounds),
            }
        )
