"""Toxicity scoring that is robust to obfuscated spelling.

Texts are deobfuscated by :mod:`geoterms.llm.deobfuscation` before training and scoring. Labelled documents are used to
build a lexicon of cues: words and prefixes that occur far more often in toxic documents. A logistic regression maps
the weighted count and density of matching words to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    split_batches,
    segment_positions,
    run_bounds,
    to_lists,
)
from geoterms.llm.deobfuscation import Deobfuscator, count_letter_ngrams
from geoterms.llm.passes import limit_batch_bytes, stage_to_parquet
from geoterms.llm.texts import WORD_SEPARATOR, extract_letter_codes, splitmix64_finalize
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

Votes = TypeVar("Votes", Column, np.ndarray)

_STEM_LENGTHS = (5, 6, 7)
# Each distinct word in a document that matches a cue counts as one vote for it, up to this per-document cap.
_MAX_VOTES = 3
# Cues are smoothed with this many pseudo-votes, split by the class prior, and must exceed the log odds ratio below.
_PRIOR_VOTES = 4
_MIN_LOG_ODDS = 1.6
_DENSITY_PRIOR_WORDS = 50
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


class Lexicon(NamedTuple):
    """Hashed ``cues``, their vote counts in ``toxic`` and ``clean`` documents, and the toxic class prior ``share``."""

    cues: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float


class ToxicityModel(NamedTuple):
    ngram_counts: np.ndarray
    lexicon: Lexicon
    coefficients: np.ndarray


class _WordFeatures(NamedTuple):
    """Row index and cue hashes for each word in a chunk: the full word, then its stems (0 if the word is too short)."""

    rows: np.ndarray
    cues: np.ndarray


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000
) -> ToxicityModel:
    """Train a spelling model on every ``text`` and a toxicity classifier on the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and conflicting labels resolve to toxic. The
    classifier is fitted on at most ``max_labelled`` full documents, sampled by hash. There is no separate cap on cues,
    so this limit also bounds the model size. Unless both classes are present, all texts get the same score.
    """
    limit_batch_bytes(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    ngram_counts = count_letter_ngrams(documents)
    broadcast_counts = sc.broadcast(ngram_counts)

    def deobfuscate(batches: Batches) -> Iterator[pa.RecordBatch]:
        deobfuscator = Deobfuscator(broadcast_counts.value)
        for chunk in split_batches(batches):
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "text": _restored(chunk["text"], deobfuscator),
                }
            )

    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")))
    )
    doc_labels = doc_labels.toDF("doc_id", "toxic").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    examples = documents.select("doc_id", F.col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = stage_to_parquet(
        examples.mapInArrow(deobfuscate, "toxic BOOLEAN, text STRING"),
        "toxicity-examples",
    )
    lexicon = _learn_lexicon(examples)
    broadcast_lexicon = sc.broadcast(tuple(lexicon))

    def featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            targets = chunk["toxic"].to_numpy(zero_copy_only=False).astype(int)
            features = _extract_features(
                chunk["text"], Lexicon(*broadcast_lexicon.value), learned_as=targets
            )
            feature_lists = to_lists(
                features.ravel(), np.arange(len(chunk) + 1) * features.shape[1]
            )
            yield pa.record_batch({"toxic": targets, "evidence": feature_lists})

    training_data = examples.mapInArrow(
        featurize, "toxic BIGINT, evidence ARRAY<DOUBLE>"
    ).toArrow()
    features = np.array(training_data["evidence"].to_pylist()).reshape(-1, 3)
    return ToxicityModel(
        ngram_counts,
        lexicon,
        _fit_logistic(features, training_data["toxic"].to_numpy()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently on its full ``text``, returning ``doc_id``, ``score`` (0 to 1) and ``restored_text``.

    ``restored_text`` is null if deobfuscation changed nothing. Null or empty texts get the same score as any text with
    no toxic words. Rows with null or duplicate ids are scored normally.
    """
    limit_batch_bytes(documents.sparkSession)
    model_state = (model.ngram_counts, tuple(model.lexicon), model.coefficients)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model_state)

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        ngram_counts, lexicon, coefficients = broadcast_model.value
        deobfuscator = Deobfuscator(ngram_counts)
        for chunk in split_batches(batches):
            restored = _restored(chunk["text"], deobfuscator)
            features = _extract_features(restored, Lexicon(*lexicon))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": _sigmoid(features @ coefficients),
                    "restored_text": pc.if_else(
                        pc.equal(restored, chunk["text"]), None, restored
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        score_partition, "doc_id BIGINT, score DOUBLE, restored_text STRING"
    )


def _restored(texts: pa.Array, deobfuscator: Deobfuscator) -> pa.Array:
    return pa.array(
        [text and deobfuscator.restore(text) for text in texts.to_pylist()], pa.string()
    )


def _words(texts: pa.Array) -> _WordFeatures:
    codes, bounds = extract_letter_codes(texts)
    is_letter = codes != WORD_SEPARATOR
    starts, ends = run_bounds(is_letter)[1:-1].reshape(-1, 2).T
    lengths = ends - starts
    # Cumulative sums of each code point times a random per-position factor give the hash of any word prefix.
    factors = splitmix64_finalize(
        np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)
    )
    sums = np.cumulative_sum(
        codes[is_letter] * factors[segment_positions(lengths)], include_initial=True
    )
    offsets = np.cumsum(lengths) - lengths
    word_hashes = ~(sums[offsets + lengths] - sums[offsets])
    stem_hashes = [
        (sums.take(offsets + n, mode="clip") - sums[offsets]) * (lengths >= n)
        for n in _STEM_LENGTHS
    ]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    return _WordFeatures(rows, np.array([word_hashes, *stem_hashes]).view(np.int64))


def _count_votes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        rows, cues = _words(chunk["text"])
        _, unique_word_idx = np.unique(cues[0] + rows, return_index=True)
        rows = np.tile(rows[unique_word_idx], len(cues))
        cues = cues[:, unique_word_idx].ravel()
        rows, cues = rows[cues != 0], cues[cues != 0]
        _, first_idx, votes = np.unique(
            cues + rows, return_index=True, return_counts=True
        )
        unique_cues, cue_idx = np.unique(cues[first_idx], return_inverse=True)
        votes, is_toxic = (
            np.minimum(votes, _MAX_VOTES),
            chunk["toxic"].to_numpy(zero_copy_only=False)[rows[first_idx]],
        )
        sums = (
            np.bincount(cue_idx, votes * class_mask).astype(np.int64)
            for class_mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([unique_cues, *sums], ["cue", "toxic", "clean"])


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Select the cues that exceed the log odds threshold, or would if one clean document's votes were left out."""
    n_toxic, n_examples = examples.agg(F.count_if("toxic"), F.count("*")).first()
    toxic_prior = (n_toxic + 1) / (n_examples + 2)
    votes = examples.mapInArrow(_count_votes, "cue BIGINT, toxic BIGINT, clean BIGINT")
    votes = votes.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    other_clean_votes = F.greatest(F.col("clean") - _MAX_VOTES, F.lit(0))
    selected_cues = votes.filter(
        F.log(_odds_ratio(F.col("toxic"), other_clean_votes, toxic_prior))
        > _MIN_LOG_ODDS
    )
    return Lexicon(
        *(column.to_numpy() for column in selected_cues.toArrow().columns), toxic_prior
    )


def _odds_ratio(toxic_votes: Votes, clean_votes: Votes, toxic_prior: float) -> Votes:
    return (toxic_votes / toxic_prior + _PRIOR_VOTES) / (
        clean_votes / (1 - toxic_prior) + _PRIOR_VOTES
    )


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, learned_as: np.ndarray | None = None
) -> np.ndarray:
    """Return each text's features: an intercept, the weighted count of distinct toxic words, and toxic word density.

    A word is weighted by its strongest cue. For training texts, pass their labels as ``learned_as`` to exclude each
    text's own votes (leave-one-out), so that it is treated like an unseen text.
    """
    words = _words(texts)
    cue_idx = (
        pc.index_in(words.cues.ravel(), pa.array(lexicon.cues))
        .fill_null(-1)
        .to_numpy()
        .reshape(words.cues.shape)
    )
    hits = np.flatnonzero(cue_idx.max(axis=0) >= 0)
    _, first_idx, counts = np.unique(
        words.cues[0, hits] + words.rows[hits], return_index=True, return_counts=True
    )
    rows, cue_idx = words.rows[hits[first_idx]], cue_idx[:, hits[first_idx]]
    n_toxic, n_clean = (
        np.append(votes, 0)[cue_idx] for votes in (lexicon.toxic, lexicon.clean)
    )
    if learned_as is not None:
        _, pair_idx, votes = np.unique(
            cue_idx * len(texts) + rows, return_inverse=True, return_counts=True
        )
        own_votes = np.minimum(votes, _MAX_VOTES)[pair_idx].reshape(cue_idx.shape) * (
            cue_idx >= 0
        )
        n_toxic = n_toxic - own_votes * learned_as[rows]
        n_clean = n_clean - own_votes * (1 - learned_as[rows])
    scores = (
        np.log(_odds_ratio(n_toxic, n_clean, lexicon.share)).max(axis=0) - _MIN_LOG_ODDS
    ).clip(0)
    smoothed_lengths = (
        np.bincount(words.rows, minlength=len(texts)) + _DENSITY_PRIOR_WORDS
    )
    distinct_sum, total_sum = (
        np.bincount(rows, weights, len(texts)) for weights in (scores, scores * counts)
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(distinct_sum),
            np.log1p(100 * total_sum / smoothed_lengths),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge-penalised logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - scores) - _RIDGE_PENALTY * coefficients
        )
    return coefficients
