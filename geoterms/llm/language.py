"""Language identification by nearest centroid.

A text is a unit vector of TF-IDF weights over its hashed letter n-grams. Spherical k-means gives each language several
centroids, so that its scripts and registers need not share one, and a text takes the language of the centroid with the
highest cosine. It is rejected if that cosine falls far below what the language's own texts of its size reach.

Centroids stay in a table. Texts meet them in blocks of bounded size, so there may be any number of languages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches,
    run_bounds,
    segment_sums,
    to_lists,
)
from geoterms.llm.passes import (
    sum_partition_arrays,
    limit_batch_bytes,
    stage_to_parquet,
)
from geoterms.llm.texts import (
    WORD_SEPARATOR,
    is_letter_or_word_end,
    extract_letter_codes,
    ngram_buckets,
)
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 15
_DIMENSIONS = 1 << _HASH_BITS
_TEXTS_PER_CENTROID = 25
_CENTROID_SCHEMA = (
    "lang STRING, centroid ARRAY<FLOAT>, usual_cosines ARRAY<DOUBLE>, settled BOOLEAN"
)


class _SparseVectors(NamedTuple):
    """Sparse rows: row ``i`` has ``weights`` in ``buckets`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    buckets: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def dot(self, columns: np.ndarray) -> np.ndarray:
        rows = (slice(start, end) for start, end in pairwise(self.bounds))
        return np.array(
            [
                self.weights[row] @ columns.take(self.buckets[row], axis=0)
                for row in rows
            ]
        )

    def size_classes(self) -> np.ndarray:
        """The binary logarithm, rounded down, of each row's number of distinct n-grams."""
        return np.log2(np.maximum(np.diff(self.bounds), 1)).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """Each of the ``size`` rows of ``centroids`` has a ``lang``, whose texts reach ``usual_cosines`` by size class."""

    idf: np.ndarray
    centroids: DataFrame
    size: int


def train_language_model(
    documents: DataFrame,
    *,
    centroids: int = 4,
    texts_per_language: int = 2000,
    passes: int = 100,
) -> LanguageModel:
    """Learn from the rows of ``doc_id``, ``text`` and ``lang`` that have a language and a letter.

    Document frequencies come from all of them. Each language's centroids, up to ``centroids``, are fitted in a task of
    their own on at most ``texts_per_language`` whole texts, drawn by hash. A warning is logged if some have not settled
    after ``passes``.
    """
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled = texts.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    sizes = materialize(labelled.groupBy("lang").count())
    n_labelled = sizes.agg(F.zeroifnull(F.sum("count"))).first()[0]
    frequencies = sum_partition_arrays(
        labelled.select("text"), _update_document_frequencies, (_DIMENSIONS,)
    )
    idf = (1 + np.log((1 + n_labelled) / (1 + frequencies))).astype(np.float32)

    def vectorise(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            buckets, weights, bounds = _normalized_tfidf_vectors(chunk["text"], idf)
            columns = [
                chunk["lang"],
                chunk["lot"],
                to_lists(buckets, bounds),
                to_lists(weights, bounds),
            ]
            yield pa.record_batch(columns, ["lang", "lot", "buckets", "weights"])

    lots = labelled.select(
        "lang",
        "text",
        (F.pmod(F.xxhash64("doc_id", "text"), 1 << 53) / (1 << 53)).alias("lot"),
    )
    drawn = lookup_join(lots, sizes, "lang")
    fitted = (
        drawn.filter(F.col("lot") * F.col("count") < texts_per_language)
        .mapInArrow(
            vectorise,
            "lang STRING, lot DOUBLE, buckets ARRAY<INT>, weights ARRAY<FLOAT>",
        )
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("number") <= texts_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_language(sample, centroids, passes), _CENTROID_SCHEMA
        )
    )
    fitted = stage_to_parquet(fitted, "centroids")
    size, unsettled = fitted.agg(F.count("*"), F.count_if(~F.col("settled"))).first()
    if unsettled:
        _log.warning(
            "%d of %d centroids have not settled after %d passes",
            unsettled,
            size,
            passes,
        )
    return LanguageModel(idf, fitted, size)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    reject_below: float = 0.35,
    block_centroids: int = 512,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` to every row, judged by its whole ``text``.

    A text is rejected if its cosine is at most ``reject_below`` times the median of the language's training texts of
    its size; it still shows the nearest language. A text that is null or has no letter is ``und``, scores 0 and is
    rejected. A model that learned nothing says ``und`` for all, and rejects only those. Ties go to the language that
    sorts first. An empty table stays empty, and input columns with the names of the new ones are replaced.

    About ``block_centroids`` of 128 KiB each are broadcast at a time, and every further block costs another pass.
    """
    limit_batch_bytes(documents.sparkSession)
    rows = documents.drop("lang_pred", "score", "rejected").select(
        F.struct("*").alias("row")
    )
    n_blocks = 1 + model.size // block_centroids
    text = F.col("row.text").cast("string")
    for number in range(n_blocks):
        block = model.centroids.filter(
            F.pmod(F.xxhash64("lang"), F.lit(n_blocks)) == number
        )
        verdict = _nearest_language(text, model.idf, block, reject_below)
        if number == 0:
            rows = rows.withColumn("best", verdict)
        else:
            best, new = (
                F.struct(-F.col(f"{name}.score"), f"{name}.lang_pred")
                for name in ("best", "new")
            )
            rows = stage_to_parquet(rows, "nearest-languages").withColumn(
                "new", verdict
            )
            rows = rows.select(
                "row",
                F.when(new < best, F.col("new")).otherwise(F.col("best")).alias("best"),
            )
    return rows.select(
        "row.*",
        "best.lang_pred",
        F.greatest("best.score", F.lit(0.0)).alias("score"),
        "best.rejected",
    )


def _nearest_language(
    text: Column, idf: np.ndarray, block: DataFrame, reject_below: float
) -> Column:
    """The verdict of a block of centroids. An empty block scores -1, so that any other one beats it."""
    fitted = block.toArrow().sort_by("lang")
    if not len(fitted):
        no_letter = ~text.rlike(r"\p{L}").eqNullSafe(True)
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(-1.0).alias("score"),
            no_letter.alias("rejected"),
        )
    columns = _flatten_to_numpy(fitted["centroid"]).reshape(-1, _DIMENSIONS).T.copy()
    usual = _flatten_to_numpy(fitted["usual_cosines"]).reshape(-1, _HASH_BITS + 1)
    shared = block.sparkSession.sparkContext.broadcast(
        (idf, np.array(fitted["lang"].to_pylist()), columns, usual)
    )

    def judge(texts: pa.Array) -> pa.StructArray:
        idf, languages, centroids, usual_cosines = shared.value
        vectors = _normalized_tfidf_vectors(texts, idf)
        cosines = vectors.dot(centroids)
        nearest = cosines.argmax(axis=1)
        has_letter = np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        scores = cosines.max(axis=1).clip(0, 1).astype(np.float64) * has_letter
        rejected = ~has_letter | (
            scores <= reject_below * usual_cosines[nearest, vectors.size_classes()]
        )
        names = np.where(has_letter, languages[nearest], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [names, scores, rejected], ["lang_pred", "score", "rejected"]
        )

    @F.arrow_udf("lang_pred STRING, score DOUBLE, rejected BOOLEAN")
    def verdict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                judge(chunk["text"])
                for chunk in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    # Marked so, the function runs once even when the caller filters on its result.
    return verdict.asNondeterministic()(text)


def _count_terms(texts: pa.Array) -> _SparseVectors:
    codes, bounds = extract_letter_codes(texts)
    firsts = np.arange(len(texts) + 1, dtype=np.uint32) << _HASH_BITS
    owners = np.repeat(firsts[:-1], np.diff(bounds))
    counted = [
        codes != WORD_SEPARATOR,
        *[is_letter_or_word_end(codes)] * (_MAX_NGRAM_LENGTH - 1),
    ]
    ngrams = zip(ngram_buckets(codes, _MAX_NGRAM_LENGTH, _HASH_BITS), counted)
    keys = np.sort(
        np.concatenate([(owners | buckets)[places] for buckets, places in ngrams])
    )
    runs = run_bounds(keys)
    distinct = keys[runs[:-1]]
    return _SparseVectors(
        (distinct % _DIMENSIONS).astype(np.int32),
        np.diff(runs),
        np.searchsorted(distinct, firsts),
    )


def _update_document_frequencies(batches: Batches, frequencies: np.ndarray) -> None:
    for chunk in split_batches(batches):
        frequencies += np.bincount(
            _count_terms(chunk["text"]).buckets, minlength=_DIMENSIONS
        )


def _normalized_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    buckets, counts, bounds = _count_terms(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    lengths = np.sqrt(segment_sums(weights**2, bounds)).astype(np.float32)
    return _SparseVectors(
        buckets, weights / np.repeat(lengths, np.diff(bounds)), bounds
    )


def _fit_language(sample: pa.Table, most_centroids: int, passes: int) -> pa.Table:
    """Spherical k-means over one language's sample, from an even random split."""
    sample = sample.sort_by("number")
    sizes = sample["buckets"].combine_chunks().value_lengths().to_numpy()
    vectors = _SparseVectors(
        _flatten_to_numpy(sample["buckets"]),
        _flatten_to_numpy(sample["weights"]),
        lengths_to_bounds(sizes),
    )
    rows = np.arange(len(sample))
    nearest = rows % np.clip(len(sample) // _TEXTS_PER_CENTROID, 1, most_centroids)
    for _ in range(passes):
        used, clusters = np.unique(nearest, return_inverse=True)
        cells = vectors.buckets * len(used) + np.repeat(clusters, sizes)
        sums = np.bincount(cells, vectors.weights, _DIMENSIONS * len(used)).reshape(
            _DIMENSIONS, -1
        )
        lengths = np.linalg.norm(sums, axis=0)
        centroids = (sums / lengths).astype(np.float32)
        cosines = vectors.dot(centroids)
        nearest = cosines.argmax(axis=1)
        if np.array_equal(nearest, clusters):
            break

    # Each text's cosine to its centroid as that would be without the text, which is what a new text can expect.
    along = cosines[rows, clusters] * lengths[clusters]
    unbiased = (along - 1) / np.sqrt(
        np.maximum(lengths[clusters] ** 2 - 2 * along + 1, 1)
    )
    usual = _medians_by_size(unbiased.clip(0, 1), vectors.size_classes())
    return pa.table(
        {
            "lang": sample["lang"][: len(used)],
            "centroid": to_lists(
                centroids.T.ravel(), np.arange(len(used) + 1) * _DIMENSIONS
            ),
            "usual_cosines": [usual] * len(used),
            "settled": [np.array_equal(nearest, clusters)] * len(used),
        }
    )


def _medians_by_size(cosines: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The median of every size class. Below the smallest class seen it falls, like a cosine, with the root of size."""
    seen = np.unique(classes)
    every = np.arange(_HASH_BITS + 1)
    medians = np.interp(
        every, seen, [np.median(cosines[classes == size]) for size in seen]
    )
    medians *= np.sqrt(2.0 ** np.minimum(every - seen[0], 0))
    # A class that is full of copies of one text would otherwise expect more than longer texts reach.
    return np.minimum.accumulate(medians[::-1])[::-1]


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
