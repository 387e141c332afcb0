"""Exact prefix filtering for Jaccard set-similarity joins (Xiao, Wang, Lin and Yu, 2008).

All sets are sorted in one global order, rarest element first. Two sets share nothing before their first common element,
so their suffix lengths from that element bound their overlap. This gives each element a maximum partner size
(``reach``): the size of the largest similar set that could have it as the first common element. A candidate pair must
share an element at which neither set exceeds the other's maximum partner size.

For pages generated from the same template, page-specific text sorts first. If there is too much of it for the pages to
be near-duplicates, the bound drops below their size by the first shared element, so they are never compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.llm.batches import segment_positions, ranges
from geoterms.llm.passes import stage_to_parquet
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


class PrefixFilter:
    """In-memory prefix filter over the sets in a single task."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self._sizes = np.array([len(elements) for elements in sets])
        _, element_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        rows = np.repeat(np.arange(len(sets)), self._sizes)
        frequency_order = np.argsort(frequencies)
        ranks = (
            np.sort(rows << 32 | np.argsort(frequency_order)[element_ids]) & 0xFFFFFFFF
        )
        sizes = self._sizes[rows]
        max_partner_sizes = (sizes - segment_positions(self._sizes)) * (
            100 + percent
        ) // percent - sizes
        # The smaller set of a pair must allow a partner of at least its own size.
        min_sizes = np.full(len(frequencies), np.iinfo(np.int64).max)
        np.minimum.at(
            min_sizes,
            ranks[max_partner_sizes >= sizes],
            sizes[max_partner_sizes >= sizes],
        )
        prefix_mask = (frequencies[frequency_order][ranks] > 1) & (
            max_partner_sizes >= min_sizes[ranks]
        )
        self._ranks = ranks[prefix_mask]
        self._reach = max_partner_sizes[prefix_mask]
        self._bounds = np.searchsorted(rows[prefix_mask], np.arange(len(sets) + 1))

    def may_link(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask over ``candidates`` that is false where similarity to set ``row`` cannot meet the threshold."""
        prefix = slice(*self._bounds[row : row + 2])
        mask = np.zeros(len(candidates), bool)
        if prefix.start < prefix.stop:
            counts = self._bounds[candidates + 1] - self._bounds[candidates]
            candidate_pos = ranges(self._bounds[candidates], counts)
            candidate_idx = np.repeat(np.arange(len(candidates)), counts)
            query_pos = np.minimum(
                prefix.start
                + np.searchsorted(self._ranks[prefix], self._ranks[candidate_pos]),
                prefix.stop - 1,
            )
            sizes_compatible = (self._reach[candidate_pos] >= self._sizes[row]) & (
                self._reach[query_pos] >= self._sizes[candidates][candidate_idx]
            )
            mask[
                candidate_idx[
                    sizes_compatible
                    & (self._ranks[query_pos] == self._ranks[candidate_pos])
                ]
            ] = True
        return mask


def assign_prefix_buckets(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return ``group`` and ``node`` rows such that similar sets in different components share at least one new group.

    ``sets_df`` has the ``group`` to search within, a ``node``, its current connected component (``part``), and its
    distinct ``shingles``.
    """
    size = F.col("size")
    max_partner_size = F.col("reach")
    sets_df = stage_to_parquet(
        sets_df.withColumns(
            {"set": F.monotonically_increasing_id(), "size": F.size("shingles")}
        ),
        "shingle-sets",
    )
    shingles_df = sets_df.select(
        "set", "node", "part", "size", "group", F.explode("shingles").alias("shingle")
    )
    shingles_df = shingles_df.withColumn("group", F.xxhash64("group", "shingle")).drop(
        "shingle"
    )
    shared_df = lookup_join(
        shingles_df,
        materialize(shingles_df.groupBy("group").count().filter(F.col("count") > 1)),
        "group",
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("set").orderBy(F.desc("count"), "group"))
        .cast("long")
    )
    bounds_df = shared_df.withColumn(
        "reach", F.floor(suffix_length * (100 + percent) / percent) - size
    )
    prefixes_df = stage_to_parquet(
        bounds_df.filter(100 * max_partner_size >= percent * size.cast("long")).drop(
            "set", "count"
        ),
        "prefixes",
    )
    buckets_df = prefixes_df.groupBy("group").agg(
        F.min(F.when(max_partner_size >= size, size)).alias("smallest"),
        (F.min("part") < F.max("part")).alias("mixed"),
    )
    buckets_df = materialize(
        buckets_df.filter(F.col("mixed") & F.isnotnull("smallest"))
    )
    return (
        lookup_join(prefixes_df, buckets_df, "group")
        .filter(max_partner_size >= F.col("smallest"))
        .select("group", "node")
        .distinct()
    )
