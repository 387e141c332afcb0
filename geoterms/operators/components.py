"""Connected components of a graph given as a table of edges.

Each iteration first contracts the components within each partition, then applies the large-star and small-star steps
of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
path length, and no component has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.operators.joins import fits_broadcast, lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_NODES_PER_TASK = 500_000


def connected_components(
    input_edges: DataFrame, *, nodes_per_task: int = _NODES_PER_TASK
) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two non-null columns of one orderable type. Each task gets about ``nodes_per_task`` edges, since
    larger partitions allow more local contraction, and never keeps more nodes than that in memory.
    """
    edges = input_edges.toDF("node", "root")
    while True:
        edges = materialize(edges)
        num_partitions = edges.count() // nodes_per_task + 1
        contracted = edges.coalesce(num_partitions).mapInArrow(
            lambda batches: _contract_local_components(batches, nodes_per_task),
            edges.schema,
        )
        edges = materialize(contracted)
        if num_partitions == 1 or _has_converged(edges):
            return edges
        can_broadcast = fits_broadcast(edges)
        edges = _small_star(
            materialize(_large_star(edges, can_broadcast)), can_broadcast
        )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, linking each node directly to the smallest node in its local component."""
    parents, schema = {}, None

    def find(node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        star_edges = pa.record_batch(
            [nodes, [find(node) for node in nodes]], schema=schema
        )
        parents.clear()
        return star_edges

    for batch in batches:
        schema = batch.schema
        for endpoints in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(map(find, endpoints))
            if low != high:
                parents[high] = low
            if len(parents) >= max_nodes:
                yield flush()
    if parents:
        yield flush()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has one root and no root has a root of its own."""
    return (
        edges.select(F.posexplode(F.array("node", "root")).alias("is_root", "end"))
        .groupBy("end")
        .agg(((F.min("is_root") == 0) & (F.count("*") > 1)).alias("unsettled"))
        .agg(F.count_if("unsettled"))
        .first()[0]
    ) == 0


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest root, if it has one."""
    next_roots = _min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, next_roots, "root", "left", small=can_broadcast)
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Link each node, and all of its roots, to the smallest of those roots."""
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_roots(edges), "node", small=can_broadcast)
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()
