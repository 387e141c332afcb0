"""Compute exact node degrees in dense clusters of similar vectors without materializing the edges.

Any two vectors within half the threshold angle of a cluster's centroid are guaranteed to be connected, so edges in this
core are counted from its size. Only boundary vectors are compared with the others, block by block, and tasks return
counts. The cost of a cluster of near-duplicates is therefore linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import Batches, rebatch_by_group
from geoterms.llm.columns import let
from geoterms.llm.linking import PROBE, TILE_COLUMNS, build_probe_tiles
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Prevents floating-point rounding from classifying a boundary vector as core.
_CORE_MARGIN = 1e-9


def to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    # Rescale first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def compute_dense_cluster_degrees(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return partial ``degree`` rows that sum, per ``node``, to the ``copies`` of its neighbours in its ``group``.

    ``members`` must have ``group``, a unique ``node``, ``copies`` and ``embedding``. It is scanned twice.
    """
    normalized = members.withColumn("unit", _l2_normalize(F.col("embedding")))
    sums = (
        normalized.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    centroids = materialize(
        centroids.withColumn("centre", _l2_normalize(F.col("centre")))
    )
    in_core = (
        _dot(F.col("unit"), F.col("centre"))
        >= math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
    )
    classified = lookup_join(normalized, centroids, "group").withColumn(
        "on_rim", ~in_core.eqNullSafe(True)
    )
    classified = materialize(classified.drop("unit", "centre"))

    cluster_sizes = classified.groupBy("group").agg(
        F.sum(F.when(~F.col("on_rim"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if("on_rim") / block_rows).alias("probe_blocks"),
        F.ceil(F.count("*") / block_rows).alias("target_blocks"),
    )
    with_sizes = lookup_join(classified, materialize(cluster_sizes), "group")
    core = with_sizes.filter(~F.col("on_rim")).select(
        "node", (F.col("core_copies") - F.col("copies")).alias("degree")
    )
    tiles = build_probe_tiles(
        with_sizes, F.col("on_rim"), "copies", "embedding", "on_rim"
    )
    sorted_tiles = tiles.repartition(*TILE_COLUMNS).sortWithinPartitions(*TILE_COLUMNS)
    return core.union(
        sorted_tiles.mapInArrow(
            lambda batches: _count_boundary_edges(batches, threshold), core.schema
        )
    )


def _count_boundary_edges(
    batches: Batches, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count edges per tile. Boundary vectors count theirs as probes; core vectors, never probes, count as targets."""
    for batch, bounds in rebatch_by_group(batches, TILE_COLUMNS):
        for start, end in pairwise(bounds):
            tile = batch.slice(start, end - start)
            nodes, copies, sides = (
                tile[name].to_numpy() for name in ("node", "copies", "side")
            )
            vectors = to_unit_vectors(tile["embedding"])
            is_probe = sides == PROBE
            degrees = np.zeros(len(tile), np.int64)
            edges = (vectors[is_probe] @ vectors[~is_probe].T >= threshold) & (
                nodes[is_probe, None] != nodes[~is_probe]
            )
            degrees[is_probe] = edges @ copies[~is_probe]
            degrees[~is_probe] = (
                copies[is_probe]
                @ edges
                * ~tile["on_rim"].to_numpy(zero_copy_only=False)[~is_probe]
            )
            yield pa.record_batch(
                {"node": nodes[degrees > 0], "degree": degrees[degrees > 0]}
            )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    def divide_by_scalar(values: Column, scalar: Column) -> Column:
        return let(
            scalar,
            lambda divisor: F.transform(
                values, lambda value: F.try_divide(value, divisor)
            ),
        )

    scaled = divide_by_scalar(
        vector.cast("array<double>"),
        F.greatest(F.array_max(vector), -F.array_min(vector)),
    )
    return let(
        scaled, lambda values: divide_by_scalar(values, F.sqrt(_dot(values, values)))
    )
