"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Every vector keeps a list of its nearest known neighbours, seeded from a few random-hyperplane LSH tables. Each pass
compares a vector's neighbours and reverse neighbours with each other and updates the lists with closer candidates. A
list is saturated when even its last entry meets the similarity threshold; it then grows to hold all such entries, or
*links*. Once the entries near the threshold converge, recall is audited, and the graph is reseeded if it is too low.

The audit has a fixed cost per row, however rare duplicates are. One sample of vectors is compared with all others by
brute force. Another sample gets *twins*: synthetic neighbours right at the threshold, which is the hardest case. Twins
are searched for like any vector, but they have zero ``copies``, and their cosines are capped just below the threshold.

Storing all links of a large dense cluster would take quadratic space. A list that exceeds its maximum size therefore
marks an overflow node, and links among overflow nodes are counted exactly by :mod:`geoterms.llm.vectors`. To preserve
connectivity, each local join also connects every vector to an *anchor*, the smallest node reachable within that join.

An oversized bucket is first searched block by block. This connects the overflow nodes of its largest dense cluster,
whose links are counted later. Every other member is compared with the whole bucket, so splitting it loses no links.
Finally, every vector that the search has placed near a dense cluster is compared with that whole cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.llm.batches import Batches, rebatch_by_group
from geoterms.llm.linking import PROBE, TILE_COLUMNS, build_probe_tiles
from geoterms.llm.passes import sum_partition_arrays, stage_to_parquet
from geoterms.llm.vectors import compute_dense_cluster_degrees, to_unit_vectors
from geoterms.operators.components import connected_components
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_EDGES = "node BIGINT, neighbour BIGINT, cosine DOUBLE, anchor BOOLEAN"
_POINT = ["node", "copies", "space", "embedding"]
_TILE = ["space", "group", "low_block", "high_block"]
_BUCKET_ROWS = 64
# Probability that a pair at the threshold shares no LSH bucket in the initial seeding. Determines the number of tables.
_SEED_MISS_RATE = 0.3
_LEAST_MISS_RATE = 0.01
# In addition to all links, the LSH tables together propose this multiple of the list size as candidates.
_SEED_SURPLUS = 2
# Entries within this multiple of the threshold angle count as near it. The search has converged when, of the lists with
# a near entry, at most this fraction gain a new one in a pass.
_NEAR_ANGLES = 1.5
_SETTLED_SHARE = 0.01
_AUDIT_BLOCK_ROWS = 1024
_AUDIT_TASK_ROWS = 200_000
# z-score for a one-sided 95% confidence interval.
_CONFIDENCE = 1.645


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    A neighbour list holds ``list_size`` entries, or up to ``max_list_size`` links, and each pass joins ``sampled`` new
    entries per list. The audit generates ``twins`` synthetic neighbours, and compares ``audit_size`` overflow nodes and
    as many other nodes with all vectors; these are sampled by hash. A task compares two blocks of about ``block_rows``.
    """

    threshold: float = 0.93
    list_size: int = 8
    max_list_size: int = 32
    sampled: int = 4
    target_recall: float = 0.98
    audit_size: int = 2000
    twins: int = 1000
    max_passes: int = 30
    block_rows: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or min(self.list_size, self.sampled, self.block_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and sizes must be positive"
            )
        if self.max_list_size < self.list_size:
            raise ValueError("max_list_size must not be below list_size")

    @property
    def twin_cosine(self) -> float:
        """The cosine, just below the threshold, that marks a match with a synthetic neighbour."""
        return math.nextafter(self.threshold, 0)


@dataclass(frozen=True)
class NeighbourGraph:
    """Result of an NN-descent search.

    ``links`` holds the links in the neighbour lists, as ``node``, ``neighbour`` and ``cosine``. ``nodes`` has each
    linked ``node``, its ``degree`` (the total copies of its neighbours) and its component's ``root``. ``recall`` is the
    audited mean recall per vector, over overflow nodes or over the others, whichever is lower; if no audited vector has
    a link, it falls back to the twin recall. ``twin_recalls`` holds the fraction of twins found after the initial
    seeding and after each pass. With 95% confidence, a pair at the threshold is found with a probability of at least
    ``recall_bound``.
    """

    links: DataFrame
    nodes: DataFrame
    recall: float
    twin_recalls: list[float]
    recall_bound: float
    seedings: int

    @property
    def passes(self) -> int:
        return len(self.twin_recalls) - 1


class _SearchProgress(NamedTuple):
    changed_share: float
    twins: int
    twins_found: int

    @property
    def recall(self) -> float:
        return self.twins_found / self.twins if self.twins else 1.0

    @property
    def recall_bound(self) -> float:
        """The lower bound of the Wilson score interval."""
        margin = _CONFIDENCE * math.sqrt(
            self.twins_found * (1 - self.recall) + _CONFIDENCE**2 / 4
        )
        return max(self.twins_found + _CONFIDENCE**2 / 2 - margin, 0) / (
            self.twins + _CONFIDENCE**2
        )


def find_embedding_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept``, ``audited_recall`` and ``recall_bound`` for each ``vec_id``.

    Vectors are linked if they share a ``label`` and the cosine similarity of their ``embedding``, in double precision,
    meets the threshold. Identical vectors are deduplicated before the search and are all linked. The smallest id in a
    component is its ``component_id`` and is marked as kept.

    Rows with a null id or label get no links, nor do vectors that are null, empty, zero or contain a null or non-finite
    value. Vectors of different lengths never link. Rows with the same id are deduplicated to the smallest valid one.
    Empty input gives an empty result.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    space = F.xxhash64("label", F.size(vector)).alias("space")
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.struct(space, vector)).alias("point"),
    )
    rows = rows.groupBy("vec_id").agg(F.min("point").alias("point"))
    rows = materialize(
        rows.withColumn("fingerprint", F.unhex(F.md5(F.col("point").cast("string"))))
    )
    points = rows.where(F.col("point").isNotNull()).groupBy("fingerprint")
    points = points.agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("point").alias("point"),
    )
    points = materialize(points.select("fingerprint", "node", "copies", "point.*"))

    graph = build_neighbour_graph(points.drop("fingerprint"), config)
    exact_duplicates = points.where(F.col("copies") > 1).select(
        "fingerprint", "node", "copies"
    )
    members = lookup_join(rows.drop("point"), exact_duplicates, "fingerprint", "left")
    members = members.withColumn("node", F.coalesce("node", "vec_id"))
    component = F.coalesce("root", "node")
    return lookup_join(members, graph.nodes, "node", "left").select(
        "vec_id",
        (F.zeroifnull("degree") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(graph.recall).alias("audited_recall"),
        F.lit(graph.recall_bound).alias("recall_bound"),
    )


def build_neighbour_graph(
    points: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Find links among ``points``, each with a unique ``node``, its ``copies``, a ``space`` and a valid ``embedding``.

    Links never cross spaces. ``points`` is read many times. Raises ``RuntimeError`` if the target recall is not reached
    within ``max_passes``.
    """
    max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(max_space_size / _BUCKET_ROWS)))
    twins = _generate_synthetic_neighbours(points, config)
    all_points = points.select(*_POINT).union(twins.select(*_POINT))
    graph = _seed_graph_with_lsh(
        all_points, None, config, bits, _SEED_MISS_RATE, draw=0
    )
    seedings = 1
    recall = None
    twin_recalls = [_measure_progress(graph, twins, config).recall]
    for iteration in range(1, config.max_passes + 1):
        marked_graph = graph.withColumn(
            "introduced", F.col("introduced") | F.col("sampled")
        )
        graph = _merge_candidate_edges(
            marked_graph,
            _find_candidate_edges(all_points, graph, config),
            config,
            draw=iteration,
        )
        progress = _measure_progress(graph, twins, config)
        twin_recalls.append(recall := progress.recall)
        if iteration < config.max_passes and progress.changed_share > _SETTLED_SHARE:
            continue
        if recall >= config.target_recall:
            graph = _add_dense_cluster_edges(points, graph, config, draw=iteration)
            nodes = _compute_degrees_and_roots(points, graph, config)
            audited_recall = audit_recall(
                points,
                nodes,
                config,
                crowded=_find_overflow_nodes(graph, config),
                draw=iteration,
            )
            if (
                recall := recall if audited_recall is None else audited_recall
            ) >= config.target_recall:
                links = graph.where(F.col("cosine") >= config.threshold).select(
                    "node", "neighbour", "cosine"
                )
                return NeighbourGraph(
                    links, nodes, recall, twin_recalls, progress.recall_bound, seedings
                )
        # Size the new LSH tables to leave half as many misses as the target recall allows.
        miss_rate = max((1 - config.target_recall) / (1 - recall) / 2, _LEAST_MISS_RATE)
        graph = _seed_graph_with_lsh(
            all_points, graph, config, bits, miss_rate, draw=iteration
        )
        seedings = seedings + 1
    raise RuntimeError(
        f"the neighbour graph is not settled after {config.max_passes} passes; recall was {recall}"
    )


def audit_recall(
    points: DataFrame,
    degrees: DataFrame,
    config: NNDescentConfig,
    *,
    crowded: DataFrame | None = None,
    draw: int = 0,
) -> float | None:
    """Return the mean ratio of found to true ``degree`` over sampled vectors, or None if none has a true link.

    The ``crowded`` nodes are sampled as a separate stratum, and the lower of the two means is returned.
    """
    strata = (
        [points]
        if crowded is None
        else [points.join(crowded, "node", how) for how in ("left_anti", "left_semi")]
    )
    samples = (
        _sample_points(df, config.audit_size, draw).withColumn("stratum", F.lit(n))
        for n, df in enumerate(strata)
    )
    sample = (
        reduce(DataFrame.union, samples)
        .join(degrees.select("node", "degree"), "node", "left")
        .toArrow()
    )
    if not len(sample):
        return None
    [batch], sampled_nodes = (
        sample.combine_chunks().to_batches(),
        sample["node"].to_numpy(),
    )
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        {space: rest for space, *rest in _iter_spaces(batch)}
    )

    def count_true_links(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            for start in range(0, len(batch), _AUDIT_BLOCK_ROWS):
                for space, rows, vectors in _iter_spaces(
                    batch.slice(start, _AUDIT_BLOCK_ROWS)
                ):
                    if space in broadcast_queries.value:
                        query_rows, queries = broadcast_queries.value[space]
                        not_self = (
                            sampled_nodes[query_rows, None] != nodes[start + rows]
                        )
                        counts[query_rows] += (
                            (queries @ vectors.T >= config.threshold) & not_self
                        ) @ copies[start + rows]

    true_degrees = sum_partition_arrays(
        points.coalesce(1 + points.count() // _AUDIT_TASK_ROWS),
        count_true_links,
        (len(sample),),
    )
    broadcast_queries.destroy()
    recalls = np.minimum(
        sample["degree"].fill_null(0).to_numpy()[true_degrees > 0]
        / true_degrees[true_degrees > 0],
        1,
    )
    stratum_ids = sample["stratum"].to_numpy()[true_degrees > 0]
    return min(
        (float(recalls[stratum_ids == stratum].mean()) for stratum in set(stratum_ids)),
        default=None,
    )


def _sample_points(points: DataFrame, size: int, draw: int) -> DataFrame:
    return points.select(*_POINT).orderBy(F.xxhash64("node", F.lit(draw))).limit(size)


def _generate_synthetic_neighbours(
    points: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Generate a twin for each sampled ``source`` point, in a random direction and just within the threshold."""
    sources = _sample_points(points, config.twins, draw=0).toArrow()
    rng = np.random.default_rng(0)
    angle = 0.999 * math.acos(config.threshold)
    vectors = []
    for embedding in sources["embedding"]:
        [unit] = to_unit_vectors(pa.array([embedding]))
        orthogonal = rng.standard_normal(len(unit))
        orthogonal -= (orthogonal @ unit) * unit
        vectors.append(
            math.cos(angle) * unit
            + math.sin(angle) * orthogonal / (np.linalg.norm(orthogonal) or 1)
        )
    value_type = (
        pa.float32()
        if sources["embedding"].type.value_type == pa.float32()
        else pa.float64()
    )
    embeddings = pa.array(vectors, pa.list_(pa.float64())).cast(pa.list_(value_type))
    twins = pa.table(
        {"source": sources["node"], "space": sources["space"], "embedding": embeddings}
    )
    node_columns = {"node": F.xxhash64(F.lit("twin"), "source"), "copies": F.lit(0)}
    return (
        points.sparkSession.createDataFrame(twins).withColumns(node_columns).coalesce(1)
    )


def _measure_progress(
    graph: DataFrame, twins: DataFrame, config: NNDescentConfig
) -> _SearchProgress:
    """Measure convergence and twin recall, excluding dense clusters, whose overflow nodes would dominate both."""
    cosine = F.col("cosine")
    is_source = F.col("node") == F.col("source")
    near_edges = _filter_near_edges(graph, config)
    links = F.collect_list(
        F.when(cosine >= config.twin_cosine, F.col("neighbour"))
    ).alias("links")
    endpoints = twins.select(
        "source", F.explode(F.array("node", "source")).alias("node")
    )
    neighbour_lists = (
        near_edges.groupBy("node")
        .agg(links, F.max("gained").alias("gained"))
        .join(F.broadcast(endpoints), "node", "left")
    )
    within_limit = F.size("links") <= config.max_list_size
    # A twin's neighbour list never grows, so its source may have been dropped from a full one.
    is_dense = F.when(is_source, ~within_limit).when(
        ~is_source, F.size("links") >= config.list_size
    )
    by_source = neighbour_lists.groupBy("source").agg(
        F.count_if(within_limit).alias("lists"),
        F.count_if(within_limit & F.col("gained")).alias("changed"),
        F.max(is_dense).alias("crowded"),
        F.max(F.array_contains("links", F.col("source"))).alias("found"),
    )
    counts = F.count_if("crowded"), F.count_if(F.col("found") & ~F.col("crowded"))
    change_rate, num_excluded, num_found = by_source.agg(
        F.try_divide(F.sum("changed"), F.sum("lists")), *counts
    ).first()
    return _SearchProgress(change_rate or 0.0, twins.count() - num_excluded, num_found)


def _cap_synthetic_cosines(
    cosines: np.ndarray,
    row_copies: np.ndarray,
    column_copies: np.ndarray,
    config: NNDescentConfig,
) -> np.ndarray:
    is_synthetic = (row_copies[:, None] == 0) | (column_copies == 0)
    return np.minimum(cosines, config.twin_cosine, out=cosines, where=is_synthetic)


def _filter_near_edges(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    return graph.where(
        F.col("cosine") >= math.cos(_NEAR_ANGLES * math.acos(config.threshold))
    )


def _add_dense_cluster_edges(
    points: DataFrame, graph: DataFrame, config: NNDescentConfig, *, draw: int
) -> DataFrame:
    """Compare each vector that has a neighbour in a dense cluster with all its members, as it may link to only a few."""
    overflow_nodes = _find_overflow_nodes(graph, config)
    border_edges = (
        _filter_near_edges(graph, config)
        .join(overflow_nodes, "node", "left_anti")
        .join(points, "node", "left_semi")
    )
    border_edges = materialize(
        border_edges.join(overflow_nodes.toDF("neighbour"), "neighbour").select(
            "node", "neighbour"
        )
    )
    if border_edges.isEmpty():
        return graph
    clusters = overflow_nodes.join(_find_component_roots(graph), "node", "left").select(
        F.coalesce("root", "node").alias("group"), "node"
    )
    border_nodes = (
        lookup_join(border_edges, clusters.toDF("group", "neighbour"), "neighbour")
        .select("group", "node")
        .distinct()
    )
    links = _find_cross_block_edges(
        points, materialize(clusters.union(border_nodes)), graph, config
    )
    return _merge_candidate_edges(graph, links, config, draw=draw)


def _find_component_roots(graph: DataFrame) -> DataFrame:
    return connected_components(graph.where("anchor").select("node", "neighbour"))


def _find_overflow_nodes(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    return graph.where(F.col("rank") > config.max_list_size).select("node")


def _compute_degrees_and_roots(
    points: DataFrame, graph: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compute each node's degree and component root.

    Links between two overflow nodes are counted from their dense cluster, and all others from the neighbour lists.
    """
    roots = _find_component_roots(graph)
    overflow_nodes = _find_overflow_nodes(graph, config)
    links = graph.where(F.col("cosine") >= config.threshold).select("node", "neighbour")
    symmetric_links = links.union(links.select("neighbour", "node"))
    sparse_links = symmetric_links.join(overflow_nodes, "node", "left_anti")
    sparse_links = sparse_links.union(
        sparse_links.select("neighbour", "node")
    ).distinct()
    degrees = sparse_links.join(
        points.select("node", "copies").toDF("neighbour", "degree"), "neighbour"
    ).drop("neighbour")
    overflow_points = materialize(
        points.join(overflow_nodes, "node").join(roots, "node", "left")
    )
    if not overflow_points.isEmpty():
        members = overflow_points.select(
            F.coalesce("root", "node").alias("group"), "node", "copies", "embedding"
        )
        degrees = degrees.union(
            compute_dense_cluster_degrees(members, config.threshold, config.block_rows)
        )
    totals = degrees.groupBy("node").agg(F.sum("degree").alias("degree"))
    return materialize(
        totals.join(roots, "node", "full").withColumn(
            "root", F.coalesce("root", "node")
        )
    )


def _seed_graph_with_lsh(
    points: DataFrame,
    graph: DataFrame | None,
    config: NNDescentConfig,
    bits: int,
    miss_rate: float,
    *,
    draw: int,
) -> DataFrame:
    """Find neighbours within LSH buckets of ``bits`` random hyperplanes and merge them into ``graph``, if given.

    Vectors are hashed twice, to size the buckets and to fill them, which is cheaper than joining them to stored keys.
    """
    collision_prob = (1 - math.acos(config.threshold) / math.pi) ** bits
    # Use at least two tables: with only one, neighbours of neighbours would all be in the same bucket.
    num_tables = (
        max(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), 2)
        if bits
        else 1
    )

    @F.arrow_udf("array<bigint>")
    def hash_to_buckets(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        keys = np.zeros((len(embeddings), num_tables), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            vectors = to_unit_vectors(embeddings.take(rows))
            rng = np.random.default_rng(draw)
            for table in range(num_tables):
                sign_bits = vectors @ rng.standard_normal((length, bits)) > 0
                keys[rows, table] = sign_bits @ (1 << np.arange(bits)) + (table << bits)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), num_tables).cast(
            pa.list_(pa.int64())
        )

    members = _assign_blocks(
        points.withColumn("group", F.explode_outer(hash_to_buckets("embedding"))),
        config,
    )
    tiles = members.withColumns({"other": F.col("block"), "floor": F.lit(-1.0)})
    edges = _local_join(
        tiles,
        config,
        offers=math.ceil(config.list_size * min(1, _SEED_SURPLUS / num_tables)),
    )
    graph = _merge_candidate_edges(graph, edges, config, draw=draw)
    split_buckets = materialize(
        members.where(F.col("blocks") > 1).select(
            F.xxhash64("space", "group").alias("group"), "node"
        )
    )
    if split_buckets.isEmpty():
        return graph
    return _merge_candidate_edges(
        graph,
        _find_cross_block_edges(points, split_buckets, graph, config),
        config,
        draw=draw,
    )


def _find_cross_block_edges(
    points: DataFrame,
    split_buckets: DataFrame,
    graph: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Find the remaining links and anchor edges in ``split_buckets``, given as ``group`` and ``node``.

    All pairs are compared except those within a bucket's largest dense cluster (the overflow nodes of one component).
    """
    overflow_nodes = _find_overflow_nodes(graph, config).withColumn(
        "overflows", F.lit(True)
    )
    labelled = (
        split_buckets.join(_find_component_roots(graph), "node", "left")
        .join(overflow_nodes, "node", "left")
        .fillna({"overflows": False})
    )
    labelled = materialize(
        labelled.select(
            "group", "node", F.coalesce("root", "node").alias("part"), "overflows"
        )
    )
    component_sizes = labelled.groupBy("group", "part").agg(
        F.count("*").alias("size"), F.count_if("overflows").alias("crowd")
    )
    bucket_stats = component_sizes.groupBy("group").agg(
        F.max_by("part", F.struct("crowd", "part")).alias("largest"),
        F.ceil((F.sum("size") - F.max("crowd")) / config.block_rows).alias(
            "probe_blocks"
        ),
        F.ceil(F.sum("size") / config.block_rows).alias("target_blocks"),
    )
    members = lookup_join(labelled, materialize(bucket_stats), "group").join(
        points.drop("space"), "node"
    )
    is_probe = ~F.col("overflows") | (F.col("part") != F.col("largest"))
    tiles = build_probe_tiles(
        members, is_probe, "part", "overflows", "copies", "embedding"
    )
    sorted_tiles = tiles.repartition(*TILE_COLUMNS).sortWithinPartitions(
        *TILE_COLUMNS, "node"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: _probe_tiles(batches, config), _EDGES
    )


def _probe_tiles(batches: Batches, config: NNDescentConfig) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, TILE_COLUMNS):
        tiles = (batch.slice(start, end - start) for start, end in pairwise(bounds))
        yield _build_edge_batch(
            [edges for tile in tiles for edges in _probe_edges(tile, config)]
        )


def _probe_edges(tile: pa.RecordBatch, config: NNDescentConfig) -> Iterator[tuple]:
    """Yield the links of non-overflow probes, then anchor edges between the components that any link connects."""
    nodes = tile["node"].to_numpy()
    vectors = to_unit_vectors(tile["embedding"])
    is_probe = tile["side"].to_numpy() == PROBE
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    cosines = np.where(
        nodes[probes, None] == nodes[targets],
        -np.inf,
        vectors[probes] @ vectors[targets].T,
    )
    copies, overflows = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("copies", "overflows")
    )
    cosines = _cap_synthetic_cosines(cosines, copies[probes], copies[targets], config)
    is_link = cosines >= config.threshold

    matched_rows = np.flatnonzero(
        (cosines >= config.twin_cosine).any(axis=1) & ~overflows[probes]
    )
    nearest = np.argsort(-cosines[matched_rows], axis=1, kind="stable")[
        :, : config.max_list_size + 1
    ]
    top_cosines = np.take_along_axis(cosines[matched_rows], nearest, axis=1)
    rows, ranks = np.nonzero(top_cosines >= config.twin_cosine)
    neighbours = nodes[targets[nearest[rows, ranks]]]
    yield nodes[probes[matched_rows[rows]]], neighbours, top_cosines[
        rows, ranks
    ], np.zeros(len(rows), bool)

    components, component_indices = np.unique(
        tile["part"].to_numpy(), return_inverse=True
    )
    adjacency, (rows, columns) = np.zeros(
        (len(components), len(components)), bool
    ), np.nonzero(is_link)
    adjacency[component_indices[probes[rows]], component_indices[targets[columns]]] = (
        True
    )
    yield from _anchors(components, adjacency | adjacency.T)


def _find_candidate_edges(
    points: DataFrame, graph: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Find edges among each vector's neighbours and reverse neighbours that would improve a neighbour list.

    Newly sampled neighbours are compared with each other and, except in the lists of overflow nodes, with the nearest
    previously joined ones. Neighbourhoods with no new sample are skipped, so passes get cheaper as the lists converge.
    """

    def symmetrize(edges: DataFrame) -> DataFrame:
        return (
            edges.select("node", "neighbour")
            .union(edges.select("neighbour", "node"))
            .toDF("group", "node")
        )

    new = symmetrize(graph.where("sampled"))
    old = graph.where(F.col("introduced") & (F.col("rank") <= config.list_size))
    old = symmetrize(
        old.join(_find_overflow_nodes(graph, config), "node", "left_anti")
    ).join(new, "group", "left_semi")
    members = _assign_blocks(
        materialize(new.union(old).distinct()).withColumn("space", F.lit(0)), config
    )
    tiles = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cutoffs = graph.where(F.col("rank") == config.list_size).select(
        "node", F.col("cosine").alias("floor")
    )
    vectors = points.drop("space").join(cutoffs, "node", "left").fillna({"floor": -1.0})
    return _local_join(tiles.join(vectors, "node"), config, offers=config.list_size)


def _assign_blocks(members: DataFrame, config: NNDescentConfig) -> DataFrame:
    block_counts = members.groupBy("space", "group").agg(
        F.ceil(F.count("*") / config.block_rows).alias("blocks")
    )
    with_counts = lookup_join(
        members,
        materialize(block_counts.where(F.col("blocks") > 1)),
        ["space", "group"],
        "left",
    )
    return with_counts.fillna({"blocks": 1}).withColumn(
        "block", F.pmod(F.xxhash64("group", "node"), "blocks")
    )


def _local_join(tiles: DataFrame, config: NNDescentConfig, *, offers: int) -> DataFrame:
    """Compare the vectors of each ``block`` of a group with those of the ``other`` block.

    A vector's candidates are its links in that block, plus any of its ``offers`` nearest neighbours whose cosine
    exceeds its ``floor``.
    """
    block_pair = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    rows = tiles.withColumns(block_pair).select(
        *_TILE, "block", "node", "copies", "embedding", "floor"
    )
    sorted_tiles = rows.repartition(*_TILE).sortWithinPartitions(*_TILE, "node")
    return sorted_tiles.mapInArrow(
        lambda batches: _compare_tiles(batches, config, offers), _EDGES
    )


def _compare_tiles(
    batches: Batches, config: NNDescentConfig, offers: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, _TILE):
        nodes, copies, blocks, cutoffs = (
            batch[name].to_numpy() for name in ("node", "copies", "block", "floor")
        )
        is_cross_block = batch["low_block"].to_numpy() != batch["high_block"].to_numpy()
        edges = []
        for start, end in pairwise(bounds):
            vectors = to_unit_vectors(batch["embedding"][start:end])
            cosines = _cap_synthetic_cosines(
                vectors @ vectors.T, copies[start:end], copies[start:end], config
            )
            sides = blocks[start:end] if is_cross_block[start] else nodes[start:end]
            cosines = np.where(
                sides[:, None] == sides, -np.inf, np.minimum(cosines, cosines.T)
            )
            edges += _tile_edges(
                nodes[start:end], cosines, cutoffs[start:end], config, offers
            )
        yield _build_edge_batch(edges)


def _build_edge_batch(edges: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array(np.concatenate(chunks), from_pandas=True) for chunks in zip(*edges)
    ]
    return pa.record_batch(columns, ["node", "neighbour", "cosine", "anchor"])


def _tile_edges(
    nodes: np.ndarray,
    cosines: np.ndarray,
    cutoffs: np.ndarray,
    config: NNDescentConfig,
    offers: int,
) -> Iterator[tuple]:
    """Yield the candidate edges and anchor edges for one tile. ``nodes`` must be in ascending order."""
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, : config.max_list_size + 1]
    top_cosines = np.take_along_axis(cosines, nearest, axis=1)
    is_improvement = (top_cosines > cutoffs[:, None]) & (
        np.arange(top_cosines.shape[1]) < offers
    )
    rows, ranks = np.nonzero(is_improvement | (top_cosines >= config.twin_cosine))
    yield nodes[rows], nodes[nearest[rows, ranks]], top_cosines[rows, ranks], np.zeros(
        len(rows), bool
    )
    yield from _anchors(nodes, cosines >= config.threshold)


def _anchors(nodes: np.ndarray, adjacency: np.ndarray) -> Iterator[tuple]:
    """Yield anchor edges from each node to the smallest node in its connected component.

    ``nodes`` must be in ascending order and ``adjacency`` must be symmetric.
    """
    labels = np.arange(len(nodes))
    if adjacency.any():
        while not np.array_equal(
            labels,
            min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1),
        ):
            labels = min_labels[min_labels]
        rows = np.flatnonzero(labels != np.arange(len(nodes)))
        yield nodes[rows], nodes[labels[rows]], np.full(len(rows), np.nan), np.ones(
            len(rows), bool
        )


def _merge_candidate_edges(
    graph: DataFrame | None, offers: DataFrame, config: NNDescentConfig, *, draw: int
) -> DataFrame:
    """Merge the candidate edges in ``offers`` into ``graph``, returning the anchors and the updated neighbour lists.

    Each entry has a ``rank`` and a ``sampled`` flag for the next pass. It is ``gained`` if ``graph`` did not list it,
    and can be sampled until it is marked ``introduced``. An overflow node keeps ``max_list_size + 1`` links. Links are
    sampled first, and all lists use the same hash order, so a dense cluster is compared in only a few neighbourhoods.
    """

    def rank_within_node(*order: Column | str) -> Column:
        return F.row_number().over(Window.partitionBy("node").orderBy(*order))

    cosine, rank = F.col("cosine"), F.col("rank")
    is_link = cosine >= config.threshold
    edges = offers.withColumns({"introduced": F.lit(False), "gained": F.lit(True)})
    if graph is not None:
        edges = edges.union(
            graph.withColumn("gained", rank.isNull()).select(*edges.columns)
        )
    max_aggs = (F.max(name).alias(name) for name in ("cosine", "anchor", "introduced"))
    edges = (
        edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(*max_aggs, F.min("gained").alias("gained"))
    )
    max_rank = F.when(is_link, config.max_list_size + 1).when(
        ~is_link, config.list_size
    )
    ranked = edges.withColumn("rank", rank_within_node(cosine.desc(), "neighbour"))
    ranked = ranked.withColumns(
        {
            "cosine": F.when(rank <= max_rank, cosine),
            "rank": F.when(rank <= max_rank, rank),
        }
    )
    is_pending = rank.isNotNull() & ~F.col("introduced")
    in_sample = (
        rank_within_node(
            is_pending.desc(), is_link.desc(), F.xxhash64("neighbour", F.lit(draw))
        )
        <= config.sampled
    )
    # A checkpoint would carry over the planner's size estimate, whose digit count multiplies with each pass's joins.
    return stage_to_parquet(
        ranked.where(rank.isNotNull() | F.col("anchor")).withColumn(
            "sampled", in_sample & is_pending
        ),
        "neighbours",
    )


def _iter_spaces(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each space in the batch with its row indices and unit vectors."""
    spaces = batch["space"].to_numpy()
    for space in np.unique(spaces):
        rows = np.flatnonzero(spaces == space)
        yield int(space), rows, to_unit_vectors(batch["embedding"].take(rows))
