"""Exact BM25 search of a corpus for a set of queries, using integer arithmetic so rankings are fully reproducible.

A score is the inner product of a query's term weights with a document's saturated term frequencies. Queries are
processed in blocks of bounded size. For each block, a first pass records every document's length and its counts of the
block's terms, from which Spark aggregates the corpus statistics. A second pass splits those counts into shards, builds
a :class:`~geoterms.llm.ball_tree.BallTree` on each and searches it. Each task carries its top-k results across shards,
so later shards are pruned more aggressively and only the top-k results are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.llm.ball_tree import BallTree, TopK, Query
from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches,
    from_binary,
    coalesce_batches,
    to_binary,
)
from geoterms.llm.passes import (
    sum_partition_arrays,
    limit_batch_bytes,
    stage_to_parquet,
)
from geoterms.operators.ranking import top_n_per_group
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)
_NULL_ID = np.iinfo(np.int64).max
_TEXT_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class RankingConfig:
    """The number of results per query and the BM25 parameters k1 and b."""

    top: int = 10
    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"{self} needs a positive top, a k1 of at least 0 and a b from 0 to 100 percent"
            )

    def term_weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return inverse document frequencies, in thousandths."""
        ratios = (
            (2 * n_documents + 2) / (2 * count + 1) for count in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_norms(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length norms, in percent. Uses Python integers, as products can overflow int64 on a large corpus."""
        b = self.b_percent
        return np.array(
            [
                100 - b + b * length * n_documents // n_terms
                for length in lengths.tolist()
            ],
            np.int64,
        )

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, ``tf / (tf + k1 * norm)``, in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


def search(
    documents: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    *,
    block_bytes: int = 2 << 20,
    shard_entries: int = 1 << 19,
) -> DataFrame:
    """Return the top documents for each query in ``items`` (``item_id``, ``text``).

    The result has columns ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are the runs of ASCII letters, digits and non-ASCII characters in the full text, with A-Z lowercased. A query
    term counts once per occurrence. Only positive scores are ranked, and ties are broken by ``doc_id``.
    ``block_bytes`` of items are broadcast at a time, and a tree holds about ``shard_entries`` term counts; neither
    affects the result.

    Null and empty texts have no terms, and such documents are excluded from the corpus statistics. Duplicate document
    rows are ranked separately, and a null ``doc_id`` sorts last among ties. Items are deduplicated, and different texts
    with the same ``item_id`` each get their own ranking. If either input is empty, so is the result.
    """
    limit_batch_bytes(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id"), text
    )
    queries = items.select(F.col("item_id").cast("long"), text).distinct()
    n_blocks = (
        1 + (queries.agg(F.sum(F.length("text") + 8)).first()[0] or 0) // block_bytes
    )
    query_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (queries.filter(query_block == block_id) for block_id in range(n_blocks))
    return reduce(
        DataFrame.union,
        (
            _search_block(texts, block.toArrow(), ranking, shard_entries)
            for block in blocks
        ),
    )


def _search_block(
    texts: DataFrame, items: pa.Table, ranking: RankingConfig, shard_entries: int
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    vocab = _extract_terms(items["text"])[0].unique()
    vocab_bc = sc.broadcast(vocab)

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, limit=_TEXT_CHUNK_BYTES):
            lengths, terms, counts, bounds = _count_terms(chunk["text"], vocab_bc.value)
            packed = (
                to_binary(values.astype("<i4"), bounds) for values in (terms, counts)
            )
            yield pa.record_batch(
                [chunk["doc_id"], lengths, *packed],
                ["doc_id", "length", "terms", "counts"],
            )

    def add_doc_freqs(batches: Batches, doc_freqs: np.ndarray) -> None:
        for batch in batches:
            doc_freqs += np.bincount(
                from_binary(batch["terms"], "<i4")[0], minlength=len(doc_freqs)
            )

    doc_terms = texts.mapInArrow(
        count_terms, "doc_id BIGINT, length BIGINT, terms BINARY, counts BINARY"
    )
    doc_terms = stage_to_parquet(doc_terms.filter(F.col("length") > 0), "term-counts")
    n_docs, n_terms = doc_terms.agg(F.count("*"), F.sum("length")).first()
    idf = ranking.term_weights(
        sum_partition_arrays(doc_terms.select("terms"), add_doc_freqs, (len(vocab),)),
        n_docs,
    )
    _, terms, query_tf, bounds = _count_terms(items["text"], vocab)
    weighted = [
        Query(terms[start:end], query_tf[start:end] * idf[terms[start:end]])
        for start, end in pairwise(bounds)
    ]
    queries_bc = sc.broadcast((items["item_id"].combine_chunks(), weighted, idf))

    def search_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        item_ids, queries, weights = queries_bc.value
        results = [TopK(ranking.top) for _ in queries]
        for shard in coalesce_batches(batches, "terms", 4 * shard_entries):
            (terms, bounds), (counts, _) = (
                from_binary(shard[name], "<i4") for name in ("terms", "counts")
            )
            norms = ranking.length_norms(shard["length"].to_numpy(), n_docs, n_terms)
            values = ranking.saturated(
                counts.astype(np.int64), np.repeat(norms, np.diff(bounds))
            )
            tree = BallTree(shard["doc_id"].to_numpy(), bounds, terms, values, weights)
            for query, top_k in zip(queries, results):
                tree.search(query, top_k)
        if results:
            indices = np.repeat(
                np.arange(len(results)), [len(top_k.ids) for top_k in results]
            )
            hits = map(
                np.concatenate, zip(*((top_k.ids, top_k.scores) for top_k in results))
            )
            yield pa.record_batch(
                [indices, item_ids.take(indices), *hits],
                ["query", "item_id", "doc_id", "score"],
            )

    schema = "query BIGINT, item_id BIGINT, doc_id BIGINT, score BIGINT"
    candidates = doc_terms.filter(F.length("terms") > 0).mapInArrow(
        search_shards, schema
    )
    ranked = top_n_per_group(
        candidates, "query", [F.desc("score"), "doc_id"], ranking.top
    )
    return ranked.select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"), "score"
    )


def _extract_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize binary texts, returning a flat array of terms and each text's bounds in it."""
    data, bounds = from_binary(texts, "u1")
    tokens = pc.ascii_split_whitespace(
        to_binary(_BYTE_NORMALIZATION_TABLE.take(data), bounds).view(pa.string())
    )
    is_term = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_term).view(pa.binary()),
        lengths_to_bounds(is_term)[tokens.offsets.to_numpy()],
    )


def _count_terms(
    texts: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each text's length in terms, its distinct in-vocabulary term ids, their counts and each text's bounds."""
    terms, bounds = _extract_terms(texts)
    term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    keys = np.repeat(np.arange(len(texts)) << 32, np.diff(bounds)) | term_ids
    keys, counts = np.unique(keys.compress(term_ids >= 0), return_counts=True)
    return (
        np.diff(bounds),
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(bounds)) << 32),
    )
