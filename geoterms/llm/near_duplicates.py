"""Detect near-duplicate documents using MinHash LSH and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a short bitmap for each MinHash sample. Shared
samples cancel in the XOR of two sketches, so their Hamming distance estimates how many samples differ, and is most
accurate for similar sets. By default, a 64-byte sketch replaces about a kilobyte of samples.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share an LSH band are compared by sketch, and matching nodes form candidate clusters.
3. Only the texts in those clusters are read again, and their links are verified on the full shingle sets.

Pages built from the same template can fall below the similarity threshold yet be too similar for a sketch to
distinguish. Within a cluster, an exact :mod:`~geoterms.llm.prefix_filter` prunes such pairs without comparing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches,
    from_binary,
    to_binary,
    to_lists,
)
from geoterms.llm.linking import Matcher, link_groups
from geoterms.llm.passes import limit_batch_bytes, stage_to_parquet
from geoterms.llm.prefix_filter import PrefixFilter, assign_prefix_buckets
from geoterms.llm.texts import splitmix64_finalize, split_words
from geoterms.operators.joins import broadcast_if_small, lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SIGNATURE_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, n_bytes BIGINT, fingerprint BINARY, sketch BINARY, bands ARRAY<BIGINT>"
_BAND_MISS_RATE = 1e-5
_SCREEN_DEVIATIONS = 5
# Per-row overhead added to each text's byte size, so that blocks are bounded in both rows and bytes.
_TEXT_WEIGHT = 4096
# Number of failed comparisons for a row after which its remaining candidates go through the prefix filter.
_MAX_DIRECT_FAILURES = 4


@dataclass(frozen=True)
class OddSketcher:
    """Shingles, sketches and compares documents. ``percent`` is the minimum Jaccard similarity for a link."""

    shingle_words: int = 5
    percent: int = 80
    samples: int = 252
    bits: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.samples, self.bits) < 1
            or self.bits % 64
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, bits a multiple of 64 and percent from 1 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The largest LSH band size whose false negative rate at the threshold is at most ``_BAND_MISS_RATE``."""
        similarity = self.percent / 100
        miss_rates = {
            rows: (1 - similarity**rows) ** (self.samples // rows)
            for rows in range(1, self.samples + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= _BAND_MISS_RATE
            ),
            default=1,
        )

    @property
    def max_differing_bits(self) -> int:
        """The Hamming distance cutoff: five standard deviations above the mean for a pair at the threshold."""
        similarity = self.percent / 100
        expected_flips = 2 * self.samples * (1 - similarity)
        decay = math.exp(-2 * expected_flips / self.bits)
        sampling_variance = 4 * self.samples * similarity * (1 - similarity) * decay**2
        collision_variance = self.bits / 4 * (1 - decay**2) - expected_flips * decay**2
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(self.bits / 2 * (1 - decay) + _SCREEN_DEVIATIONS * stddev)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(texts)
        word_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        padded = np.insert(
            word_hashes[words.ids], np.repeat(words.bounds[1:], self.shingle_words), 0
        )
        hashes = np.zeros_like(padded)
        for shift in range(self.shingle_words):
            hashes = splitmix64_finalize(hashes + np.roll(padded, -shift))
        lengths = np.diff(words.bounds)
        shingle_counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = lengths_to_bounds(lengths + self.shingle_words)
        return [
            _distinct(hashes[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]

    def minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of MinHash samples per set, with each sample hashed together with its index."""
        bounds = lengths_to_bounds([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(np.diff(bounds))
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        min_hashes = np.zeros((len(shingle_sets), self.samples), np.uint64)
        for sample, multiplier in enumerate(
            splitmix64_finalize(sample_ids).astype(np.uint32) | 1
        ):
            min_hashes[non_empty, sample] = np.minimum.reduceat(
                hashes * multiplier, bounds[non_empty]
            )
        return splitmix64_finalize(min_hashes | sample_ids << 32)

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Return one packed bitmap per row of samples. Each bit is the parity of the number of samples mapped to it."""
        bit_indices = (samples % self.bits).astype(np.int64) + self.bits * np.arange(
            len(samples)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(samples) * self.bits) % 2
        )
        return np.packbits(parities).reshape(len(samples), -1)

    def sign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        band_rows = self.band_rows
        n_bands = self.samples // band_rows
        for chunk in split_batches(batches):
            shingle_sets = self.shingle_sets(chunk["text"])
            samples = self.minhashes(shingle_sets)
            row_offsets = np.arange(len(shingle_sets) + 1)
            band_keys = (
                samples[:, : n_bands * band_rows]
                .reshape(-1, band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "n_bytes": chunk["n_bytes"],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": to_binary(
                        self.odd_sketches(samples), row_offsets * (self.bits // 8)
                    ),
                    "bands": to_lists(band_keys, row_offsets * n_bands),
                }
            )

    def list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the rows with the ``text`` column replaced by ``shingles``."""
        for chunk in split_batches(batches):
            shingle_sets = self.shingle_sets(chunk["text"])
            shingles = to_lists(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_bounds([len(s) for s in shingle_sets]),
            )
            yield chunk.drop_columns(["text"]).append_column("shingles", shingles)

    def screen(self, batch: pa.RecordBatch) -> Matcher:
        """Return a matcher that accepts rows whose sketches are within the Hamming distance cutoff."""
        sketches = _sketch_words(batch)
        max_distance = self.max_differing_bits
        return lambda row, candidates, components: components[
            _hamming_distances(sketches, row, candidates) <= max_distance
        ]

    def confirm(self, batch: pa.RecordBatch) -> Matcher:
        """Return a matcher that checks exact Jaccard similarity, trying candidates with the closest sketches first."""
        sketches = _sketch_words(batch)
        max_distance = self.max_differing_bits
        shingle_sets = [
            shingles
            for chunk in split_batches([batch])
            for shingles in self.shingle_sets(chunk["text"])
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        get_prefix_filter = cache(lambda: PrefixFilter(shingle_sets, self.percent))

        def find_matching_components(
            row: int, candidates: np.ndarray, components: np.ndarray
        ) -> np.ndarray:
            distances = _hamming_distances(sketches, row, candidates)
            min_sizes = np.minimum(sizes[candidates], sizes[row])
            max_sizes = np.maximum(sizes[candidates], sizes[row])
            pending = np.flatnonzero(
                (distances <= max_distance)
                & (100 * min_sizes >= self.percent * max_sizes)
            )
            pending = pending[np.argsort(distances[pending])]
            matched, failures = set(), 0
            while len(pending):
                candidate = candidates[pending[0]]
                component = components[pending[0]]
                pending = pending[1:]
                if component in matched or self._similar(
                    shingle_sets[row], shingle_sets[candidate]
                ):
                    matched.add(component)
                elif (failures := failures + 1) == _MAX_DIRECT_FAILURES:
                    pending = pending[
                        get_prefix_filter().may_link(row, candidates[pending])
                    ]
            return np.array(list(matched), np.int64)

        return find_matching_components

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        if not len(left):
            return False
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first_occurrence = np.ones(len(sorted_values), bool)
    is_first_occurrence[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first_occurrence]


def _sketch_words(batch: pa.RecordBatch) -> np.ndarray:
    return from_binary(batch["sketch"], "<u8")[0].reshape(len(batch), -1)


def _hamming_distances(
    sketches: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    return np.einsum(
        "ij->i",
        np.bitwise_count(sketches.take(candidates, axis=0) ^ sketches[row]),
        dtype=np.int32,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    sketcher: OddSketcher = OddSketcher(),
    *,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row of ``doc_id`` and ``text``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size produces one shingle.
    Linked documents form a connected component, identified by its minimum ``doc_id``, which is the document kept.
    Every link is verified on the full texts. A pair exactly at the threshold is missed about once in 100,000 times.

    Null or blank text has no shingles and no links. A row with a null id gets a null component and is kept. Rows with
    a duplicate id each get a result but count as one document. Empty input gives an empty result. Each task compares
    two blocks of about ``block_rows`` rows.
    """
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    signatures = stage_to_parquet(
        texts_with_size.mapInArrow(sketcher.sign, _SIGNATURE_SCHEMA), "signatures"
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = (
        signatures.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            (F.max("n_bytes") + _TEXT_WEIGHT).alias("weight"),
            F.first("sketch").alias("sketch"),
            F.first("bands").alias("bands"),
        )
    )
    nodes = stage_to_parquet(nodes, "distinct-signatures")

    sketches = nodes.select("node", "sketch")
    bands = nodes.select(F.explode("bands").alias("group"), "node")
    buckets = _find_shared_buckets(bands).withColumn("weight", F.lit(1))
    candidates = link_groups(
        buckets,
        sketches,
        sketcher.screen,
        block_weight=block_rows,
        link_scattered=_link_group_members,
    )
    clusters = candidates.union(candidates.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    clusters = materialize(
        clusters.join(nodes.select("node", "weight", "sketch"), "node")
    )
    candidate_texts = texts.toDF("node", "text").join(
        broadcast_if_small(clusters.select("node", "sketch")), "node"
    )
    roots = _verify_candidate_clusters(
        clusters.drop("sketch"),
        stage_to_parquet(candidate_texts.distinct(), "candidate-texts"),
        sketcher,
        block_rows,
    )

    exact_duplicates = nodes.filter(F.col("copies") > 1).select("fingerprint", "node")
    members = lookup_join(
        signatures.select("doc_id", "n_shingles", "fingerprint"),
        exact_duplicates,
        "fingerprint",
        "left",
    )
    members = members.withColumn(
        "node",
        F.when(is_linkable, F.coalesce("node", "doc_id")).otherwise(F.col("doc_id")),
    )
    component = F.coalesce("root", "node")
    return lookup_join(members, roots, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, sketcher: OddSketcher = OddSketcher()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns and one row per non-null id."""
    doc_status = (
        find_near_duplicate_groups(documents, sketcher)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(doc_status.filter(~F.col("kept") | (F.col("rows") > 1)))
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    passthrough_rows = lookup_join(rows, duplicates, "doc_id", "left").filter(
        F.col("kept").isNull()
    )
    duplicate_id_groups = lookup_join(
        rows, duplicates.filter("kept"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    deduplicated_rows = duplicate_id_groups.agg(
        F.max_by("row", F.struct("row.text", F.xxhash64(F.to_json("row")))).alias("row")
    )
    return passthrough_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the ``group`` and ``node`` rows of multi-member groups, deduplicating groups with identical members."""
    buckets = members.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest")
    )
    shared_buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("size", "digest")
        .agg(F.min("group").alias("group"))
    )
    return materialize(
        lookup_join(
            members, materialize(shared_buckets.select("group")), "group", "left_semi"
        )
    )


def _link_group_members(members: DataFrame) -> DataFrame:
    """Link each member to its group's minimum node, forming one candidate cluster for the prefix filter to split."""
    roots = materialize(members.groupBy("group").agg(F.min("node").alias("root")))
    return lookup_join(members, roots, "group").select("node", "root")


def _verify_candidate_clusters(
    clusters: DataFrame, texts: DataFrame, sketcher: OddSketcher, block_rows: int
) -> DataFrame:
    """Return connected components of verified links. Clusters that stay fragmented are regrouped by prefix shingles."""
    block_weight = block_rows * _TEXT_WEIGHT

    def link_by_prefixes(members: DataFrame) -> DataFrame:
        member_texts = (
            members.join(texts, "node")
            .select("group", "node", "part", "text")
            .hint("rebalance")
        )
        shingle_sets = member_texts.mapInArrow(
            sketcher.list_shingles,
            "group LONG, node LONG, part LONG, shingles ARRAY<LONG>",
        )
        buckets = _find_shared_buckets(
            assign_prefix_buckets(shingle_sets, sketcher.percent)
        ).join(members.select("node", "weight"), "node")
        return link_groups(
            materialize(buckets), texts, sketcher.confirm, block_weight=block_weight
        )

    return link_groups(
        clusters,
        texts,
        sketcher.confirm,
        block_weight=block_weight,
        link_scattered=link_by_prefixes,
    )
