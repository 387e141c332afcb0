"""Connected components of a match relation that holds only within groups, computed without materializing all pairs.

Each group is hash-partitioned into blocks of bounded weight. Each block is first searched independently, which connects
a clique of matches in linear time. If a split group still has several components, the members outside the largest one
are then compared with all other members, one pair of blocks (a *tile*) at a time. No link is missed, and each task
returns only a spanning forest. Tiling would be quadratic for a *scattered* group, one with many blocks outside its
largest component, so such groups are delegated to a caller-supplied function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import Batches, rebatch_by_group
from geoterms.operators.components import connected_components
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a row index in a batch, candidate row indices and their component ids; returns the components the row matches.
Matcher = Callable[[int, np.ndarray, np.ndarray], np.ndarray]

TILE_COLUMNS = ["group", "probe_block", "target_block"]
# Which side of the comparison a row is on within its tile.
PROBE, BOTH, TARGET = range(3)

_MAX_PROBE_BLOCKS = 2


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_matcher: Callable[[pa.RecordBatch], Matcher],
    *,
    block_weight: int,
    link_scattered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node.

    ``members`` has integer columns ``group``, ``node`` and ``weight``. ``payloads`` has ``node`` and the columns that
    ``make_matcher`` reads. Both are scanned more than once. ``link_scattered`` receives the members of scattered
    groups, each with its current component in ``part``, and returns additional edges.
    """

    def count_blocks(weight: Column, count: Column) -> Column:
        return F.least(F.ceil(weight / block_weight), count)

    def link_tiles(tiles: DataFrame) -> DataFrame:
        joined = tiles.toDF(*TILE_COLUMNS, "node", "part", "side").join(
            payloads, "node"
        )
        ordered = joined.repartition(*TILE_COLUMNS).sortWithinPartitions(
            *TILE_COLUMNS, "side"
        )
        return connected_components(
            ordered.mapInArrow(
                lambda batches: _build_spanning_forest(batches, make_matcher),
                "a LONG, b LONG",
            )
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(F.sum("weight"), F.count("*")).alias("blocks")
    )
    split_groups = materialize(block_counts.filter(F.col("blocks") > 1))
    with_block_counts = lookup_join(members, split_groups, "group", "left")
    block_id = _assign_block(F.coalesce("blocks", F.lit(1)))
    roots = link_tiles(
        with_block_counts.select(
            "group", block_id, block_id, "node", "node", F.lit(BOTH)
        )
    )
    if split_groups.isEmpty():
        return roots

    labelled = with_block_counts.filter(F.col("blocks") > 1).join(roots, "node", "left")
    labelled = materialize(
        labelled.select(
            "group", "node", "weight", F.coalesce("root", "node").alias("part")
        )
    )
    components = labelled.groupBy("group", "part").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    unresolved_groups = components.groupBy("group").agg(
        F.max_by("part", F.struct("weight", "part")).alias("largest"),
        count_blocks(F.sum("weight") - F.max("weight"), F.sum("count")).alias(
            "probe_blocks"
        ),
        count_blocks(F.sum("weight"), F.sum("count")).alias("target_blocks"),
    )
    unresolved_groups = materialize(unresolved_groups.filter(F.col("probe_blocks") > 0))
    is_scattered = (F.col("probe_blocks") > _MAX_PROBE_BLOCKS) & F.lit(
        link_scattered is not None
    )
    scattered_flags = [
        scattered
        for (scattered,) in unresolved_groups.select(is_scattered).distinct().collect()
    ]
    is_probe = F.col("part") != F.col("largest")
    for scattered in scattered_flags:
        pending = lookup_join(
            labelled, unresolved_groups.filter(is_scattered == scattered), "group"
        )
        roots = roots.union(
            link_scattered(pending)
            if scattered
            else link_tiles(build_probe_tiles(pending, is_probe, "part"))
        )
    return connected_components(roots) if scattered_flags else roots


def build_probe_tiles(
    members: DataFrame, is_probe: Column, *extra_cols: str
) -> DataFrame:
    """Replicate members across tiles so that each probe shares exactly one tile with every member of its group.

    ``members`` has ``group``, ``node`` and the group's block counts, ``probe_blocks`` and ``target_blocks``. The result
    has ``TILE_COLUMNS``, ``node``, ``extra_cols`` and ``side``.
    """

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    members = members.filter(F.col("probe_blocks") > 0)
    probe_cols = (
        "group",
        _assign_block("probe_blocks"),
        explode_blocks("target_blocks"),
        "node",
        *extra_cols,
        F.lit(PROBE),
    )
    target_cols = (
        "group",
        explode_blocks("probe_blocks"),
        _assign_block("target_blocks"),
        "node",
        *extra_cols,
        F.lit(TARGET),
    )
    tiles = (
        members.filter(is_probe).select(*probe_cols).union(members.select(*target_cols))
    )
    return tiles.toDF(*TILE_COLUMNS, "node", *extra_cols, "side")


def _assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_blocks)


def _build_spanning_forest(
    batches: Batches, make_matcher: Callable[[pa.RecordBatch], Matcher]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges that merge components within each tile. Rows that are already connected are not compared."""
    for batch, bounds in rebatch_by_group(batches, TILE_COLUMNS):
        matcher, sides, component_ids = (
            make_matcher(batch),
            batch["side"].to_numpy(),
            batch["part"].to_numpy().copy(),
        )
        edges = []
        for start, end in pairwise(bounds):
            target_start, probe_end = start + np.searchsorted(
                sides[start:end], [BOTH, TARGET]
            )
            tile_components = component_ids[start:end]
            for row in range(start, probe_end):
                first_candidate = max(row + 1, target_start)
                candidates = first_candidate + np.flatnonzero(
                    component_ids[first_candidate:end] != component_ids[row]
                )
                if len(candidates) and len(
                    matched := matcher(row, candidates, component_ids[candidates])
                ):
                    matched = list(set(matched.tolist()))
                    edges += [
                        (component_id, component_ids[row]) for component_id in matched
                    ]
                    tile_components[np.isin(tile_components, matched)] = component_ids[
                        row
                    ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )
