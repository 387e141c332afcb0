"""Exact substring deduplication across documents, using suffix arrays over size-bounded shards.

A *window* is a substring of the minimum length that counts as a duplicate. Every duplicate is detected by a suffix
array over the raw bytes. Hashes are used only to co-locate equal windows in one shard:

1. Documents are hash-partitioned into *blocks*, once. Each window gets a content-defined substring as its *anchor*, so
   equal windows have equal anchors and adjacent windows usually share one.
2. A global aggregation finds the anchors that occur in multiple blocks, since only their windows can repeat across
   blocks, and assigns each a *route* (shuffle key). Anchors with the same origin share a route, which keeps a copied
   passage together.
3. Each block is deduplicated locally with a suffix array, and only the first occurrence of a window is shuffled. Even a
   passage shared by a third of all documents is therefore sent only once per block.
4. Consecutive windows with the same route are shuffled together as a *fragment*. Fragments are sorted by route and split
   into shards, whose suffix arrays identify the windows that occur in an earlier document. To limit skew, a frequent
   anchor gets its own route. If it would overflow a shard, its windows are routed individually by their own hashes.
5. The matches are shuffled back to their blocks, which remove the duplicate spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    from_binary,
    coalesce_batches,
    ranges,
    run_bounds,
    to_binary,
    to_lists,
    find_true_runs,
)
from geoterms.llm.passes import limit_batch_bytes
from geoterms.llm.suffix_arrays import find_first_equal_windows, read_machine_words
from geoterms.llm.texts import splitmix64_finalize
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCKS_PER_BUCKET = 2
# Tasks stay small until the target task count is reached, then grow up to the maximum blocks per task.
_TARGET_TASKS = 2048
_MAX_BLOCKS_PER_TASK = 128
_FRAGMENT_BYTES = 64
_SEED_BYTES = 4
_SEED_HASH_MULTIPLIER = 0x9E3779B1
_POSITION_BITS = 16
_MAX_WINDOW_BYTES = 1 << _POSITION_BITS - 1
# An origin is a 1 KiB region of a block, containing roughly ``_ANCHORS_PER_ORIGIN`` anchors.
_ORIGIN_BITS = 10
_ANCHORS_PER_ORIGIN = 64
# Routes are hashes with the ``_SHARED`` bit set, so they never collide with the other two sentinel values.
_PRIVATE, _CROWDED, _SHARED = range(3)
# Each match in the ``verdicts`` column has three fields: a run's first window, its length, and a distance. Distance 0
# marks the run for removal. Any other distance is a back-reference: the run inherits the result of the run that far back.
_MATCH_FIELD_COUNT = 3


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start``, and ``end``
    exclusive), and the ``kept`` bytes, which may begin or end mid-character. Substrings are matched against the original
    input and never cross document boundaries. Block and shard sizes bound task memory and do not affect the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. A text longer than a block is not split. Empty input gives an empty result.
    """
    if not 0 < min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}, not {min_bytes}"
        )
    limit_batch_bytes(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts_df = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    n_blocks = (
        1
        + (texts_df.agg(F.sum(F.length("text") + _FRAGMENT_BYTES)).first()[0] or 0)
        // block_bytes
    )
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    n_tasks = max(min(n_buckets, _TARGET_TASKS), n_blocks // _MAX_BLOCKS_PER_TASK)
    with_block_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    )
    # All three consumers of ``blocks`` reuse this shuffle.
    blocks = with_block_df.repartition(n_tasks, "block").groupBy("block")

    def list_anchors(texts: pa.Table) -> pa.Table:
        return _AnchoredBlock(texts, min_bytes).anchor_lists(n_buckets)

    def build_fragments(texts: pa.Table, route_table: pa.Table) -> pa.Table:
        routes, _ = from_binary(route_table.sort_by("bucket")["routes"], "<i4")
        return _AnchoredBlock(texts, min_bytes).fragments(routes)

    def find_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _find_duplicates_in_shards(batches, min_bytes, shard_bytes)

    def remove_duplicates(texts: pa.Table, match_table: pa.Table) -> pa.Table:
        matches, _ = from_binary(match_table["verdicts"], "<i4")
        return _Block(texts, min_bytes).without(
            *matches.reshape(-1, _MATCH_FIELD_COUNT).T
        )

    routes_df = (
        blocks.applyInArrow(
            list_anchors,
            "block INT, bucket INT, anchors BINARY, counts BINARY, origins BINARY",
        )
        .repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda anchor_lists: _assign_anchor_routes(anchor_lists, shard_bytes),
            "block INT, bucket INT, routes BINARY",
        )
        .repartition(n_tasks, "block")
    )
    fragments_df = blocks.cogroup(routes_df.groupBy("block")).applyInArrow(
        build_fragments,
        "block INT, route INT, verdicts BINARY, start INT, doc_id BIGINT, text BINARY",
    )
    matches_df = (
        _split_unrouted(fragments_df, min_bytes)
        .repartition(n_tasks, "route")
        .sortWithinPartitions("route")
        .mapInArrow(find_duplicates, "block INT, verdicts BINARY")
        .repartition(n_tasks, "block")
    )
    return blocks.cogroup(matches_df.groupBy("block")).applyInArrow(
        remove_duplicates,
        "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
    )


class _Block:
    """A block's texts, concatenated in ``doc_id`` order. Windows are identified by their starting byte offset."""

    def __init__(self, texts: pa.Table, length: int) -> None:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = texts["block"][0]
        self._doc_ids = texts["doc_id"]
        self._length = length
        self._text, self._bounds = from_binary(texts["text"], "u1")

    def without(
        self, starts: np.ndarray, counts: np.ndarray, distances: np.ndarray
    ) -> pa.Table:
        """Return each document after removing the windows that the given matches mark as duplicates."""
        is_duplicate = np.zeros(len(self._text), bool)
        is_backref = distances > 0
        sources = starts - distances
        is_duplicate[ranges(starts[~is_backref], counts[~is_backref])] = True
        is_duplicate[ranges(starts[is_backref], counts[is_backref])] = is_duplicate[
            ranges(sources[is_backref], counts[is_backref])
        ]

        starts, ends = find_true_runs(is_duplicate)
        ends = ends + self._length - 1
        rows = self._rows_at(starts)
        spans = run_bounds(rows, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[spans[:-1]]
        ends = ends[spans[1:] - 1]
        rows = rows[spans[:-1]]
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self._text)
        )
        kept_bytes = self._text[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_bounds = np.searchsorted(rows, np.arange(len(self._bounds)))
        doc_starts = self._bounds[rows]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_bytes": np.diff(self._bounds),
                "spans": to_lists(spans, span_bounds),
                "kept": to_binary(
                    kept_bytes,
                    self._bounds - lengths_to_bounds(ends - starts)[span_bounds],
                ),
            }
        )

    def _rows_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, offsets, "right") - 1


class _AnchoredBlock(_Block):
    """A block with its sorted, distinct anchors and the runs of windows that map to them."""

    def __init__(self, texts: pa.Table, length: int) -> None:
        super().__init__(texts, length)
        anchor_offsets, anchor_bytes = _find_anchor_offsets(self._text, length)
        partial_window_counts = np.minimum(np.diff(self._bounds), length - 1)
        anchor_offsets[
            ranges(self._bounds[1:] - partial_window_counts, partial_window_counts)
        ] = -1
        self._runs = run_bounds(anchor_offsets)
        self._is_whole = anchor_offsets[self._runs[:-1]] >= 0
        self._places = anchor_offsets[self._runs[:-1][self._is_whole]]
        hashes = _hash_substrings(self._text, self._places, anchor_bytes)
        self._anchors, self._anchor_of_run, self._counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._last_places = np.zeros(len(self._anchors), np.int32)
        self._last_places[self._anchor_of_run] = self._places

    def anchor_lists(self, n_buckets: int) -> pa.Table:
        """Return per-bucket anchor statistics for routing. A hash's high 32 bits pick the bucket; the low 32 are stored."""
        buckets = ((self._anchors >> 32) * n_buckets >> 32).astype(np.int32)
        bounds = run_bounds(buckets)
        return pa.table(
            {
                "block": pa.repeat(self._number, len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "anchors": to_binary(self._anchors.astype("<i4"), bounds),
                "counts": to_binary(self._counts.astype("<i4"), bounds),
                "origins": to_binary(
                    (self._last_places >> _ORIGIN_BITS).astype("<u2"), bounds
                ),
            }
        )

    def fragments(self, anchor_routes: np.ndarray) -> pa.Table:
        """Return the runs of windows that may occur in other blocks, plus one row with this block's local matches.

        Runs whose anchor is a hot key (``_CROWDED``) have a null route, which is assigned later.
        """
        repeats, sources = self._echoes(
            (anchor_routes != _PRIVATE) | self._in_several_rows()
        )
        routes = self._per_window(anchor_routes)
        doc_ranks = np.repeat(_doc_id_sort_keys(self._doc_ids), np.diff(self._bounds))
        is_duplicate = doc_ranks[sources] < doc_ranks[repeats]
        should_emit = is_duplicate | (routes[repeats] != _PRIVATE)
        local_matches = self._verdicts(
            repeats[should_emit],
            np.where(is_duplicate, 0, repeats - sources)[should_emit],
        )

        routes[repeats] = _PRIVATE
        runs = run_bounds(routes)
        needs_shuffle = routes[runs[:-1]] != _PRIVATE
        starts = runs[:-1][needs_shuffle].astype(np.int32)
        ends = runs[1:][needs_shuffle].astype(np.int32)
        fragment_table = pa.table(
            {
                "start": starts,
                "route": pa.array(routes[starts], mask=routes[starts] == _CROWDED),
                "doc_id": self._doc_ids.take(self._rows_at(starts)),
                "text": self._bytes_of(starts, ends),
            }
        )
        rows = pa.concat_tables(
            [local_matches, fragment_table], promote_options="default"
        )
        return rows.append_column("block", pa.repeat(self._number, len(rows)))

    def _verdicts(self, repeats: np.ndarray, distances: np.ndarray) -> pa.Table:
        runs = run_bounds(repeats - np.arange(len(repeats)), distances)
        matches = _pack_matches(
            repeats[runs[:-1]],
            np.diff(runs),
            distances[runs[:-1]],
            np.array([0, len(runs) - 1]),
        )
        return pa.table({"route": pa.repeat(self._number, 1), "verdicts": matches})

    def _in_several_rows(self) -> np.ndarray:
        in_multiple_rows = np.zeros(len(self._anchors), bool)
        row_ends = self._bounds[self._rows_at(self._places) + 1]
        in_multiple_rows[
            self._anchor_of_run[self._last_places[self._anchor_of_run] >= row_ends]
        ] = True
        return in_multiple_rows

    def _echoes(self, anchor_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of this block's repeated windows and their first occurrences, for the selected anchors."""
        starts, ends = find_true_runs(
            self._per_window(anchor_mask & (self._counts > 1))
        )
        windows = ranges(starts, ends - starts).astype(np.int32)
        sources = windows[
            find_first_equal_windows(self._bytes_of(starts, ends), self._length)
        ]
        return windows[sources < windows], sources[sources < windows]

    def _per_window(self, anchor_values: np.ndarray) -> np.ndarray:
        """Expand per-anchor values to one per window, using zero for windows that extend past their document."""
        run_values = np.zeros(len(self._is_whole), anchor_values.dtype)
        run_values[self._is_whole] = anchor_values[self._anchor_of_run]
        return np.repeat(run_values, np.diff(self._runs))

    def _bytes_of(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        text, ends = self._text.tobytes(), ends + self._length - 1
        return pa.array(
            [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


def _find_anchor_offsets(text: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Return the start offset of each window's anchor, and the anchor length.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): an anchor starts with the window's minimum-hash seed,
    or ends with it if the seed is in the second half of the window.
    """
    anchor_offsets = np.arange(len(text), dtype=np.int32)
    half = (length - _SEED_BYTES + 1) // 2
    if half < 1:
        return anchor_offsets, length
    seeds = read_machine_words(text, "<u4")
    positions = np.arange(1 << _POSITION_BITS, dtype=np.uint32)
    for start in range(0, len(text) - length + 1, len(positions) - 2 * half + 1):
        minima = (
            seeds[start : start + len(positions)] * np.uint32(_SEED_HASH_MULTIPLIER)
            >> _POSITION_BITS
            << _POSITION_BITS
        )
        minima |= positions[: len(minima)]
        width = 1
        while step := min(width, 2 * half - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        seed_offsets = (minima - positions[: len(minima)]).astype(np.uint16)
        anchor_offsets[start : start + len(minima)] += np.minimum(
            seed_offsets, seed_offsets - np.uint16(half)
        )
    return anchor_offsets, length - half + 1


def _hash_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = read_machine_words(text)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = splitmix64_finalize(
            hashes ^ words[starts + offset] << 8 * max(offset + 8 - length, 0)
        )
    return hashes


def _doc_id_sort_keys(doc_ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each document id, with nulls last."""
    return pc.rank(doc_ids, tiebreaker="dense").to_numpy().astype(np.int32)


def _pack_matches(
    starts: np.ndarray, counts: np.ndarray, distances: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Pack the matches between each pair of consecutive bounds into one binary value."""
    return to_binary(
        np.column_stack([starts, counts, distances]).astype("<i4"),
        _MATCH_FIELD_COUNT * bounds,
    )


def _assign_anchor_routes(anchor_lists: pa.Table, shard_bytes: int) -> pa.Table:
    """Assign a route to every anchor in one bucket, returning one list of routes per block.

    A shared anchor is routed by the minimum hash of its origins, unless that could overflow a shard.
    """
    anchors, bounds = from_binary(anchor_lists["anchors"], "<i4")
    sorted_keys = np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
    block_counts = np.diff(run_bounds(sorted_keys >> 32))
    shared_idx = (
        sorted_keys.compress(np.repeat(block_counts > 1, block_counts)) & 0xFFFFFFFF
    )
    block_counts = block_counts[block_counts > 1]
    group_starts = lengths_to_bounds(block_counts)[:-1]
    blocks = np.repeat(anchor_lists["block"].to_numpy(), np.diff(bounds))[shared_idx]
    origin_hashes = splitmix64_finalize(
        blocks.astype(np.uint64) << 16
        | from_binary(anchor_lists["origins"], "<u2")[0][shared_idx]
    )
    estimated_bytes = _FRAGMENT_BYTES * np.add.reduceat(
        from_binary(anchor_lists["counts"], "<i4")[0][shared_idx],
        group_starts,
        dtype=np.int64,
    )
    origin_routes = np.minimum.reduceat(origin_hashes, group_starts).astype(np.int32)
    shared_routes = (
        np.where(
            estimated_bytes * _ANCHORS_PER_ORIGIN > shard_bytes,
            anchors[shared_idx[group_starts]],
            origin_routes,
        )
        | _SHARED
    )
    routes = np.full(len(anchors), _PRIVATE, "<i4")
    routes[shared_idx] = np.repeat(
        np.where(estimated_bytes > shard_bytes, _CROWDED, shared_routes), block_counts
    )
    return anchor_lists.select(["block", "bucket"]).append_column(
        "routes", to_binary(routes, bounds)
    )


def _split_unrouted(fragments_df: DataFrame, length: int) -> DataFrame:
    """Explode fragments with a null route into individual windows, each routed by a hash of its full content."""
    is_routed = F.isnotnull("route")
    shift = F.col("shift")
    shifts = F.sequence(
        F.lit(0), F.when(is_routed, 0).otherwise(F.length("text") - length)
    )
    text = F.when(is_routed, F.col("text")).otherwise(
        F.substring("text", shift + 1, length)
    )
    updated_columns = {
        "route": F.coalesce("route", F.hash(text)),
        "start": F.col("start") + shift,
        "text": text,
    }
    return (
        fragments_df.withColumn("shift", F.explode(shifts))
        .withColumns(updated_columns)
        .drop("shift")
    )


def _find_duplicates_in_shards(
    batches: Batches, length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that also occur in an earlier document, given fragments sorted by route.

    Block-local matches pass through unchanged. A shard may end partway through a route, so that route's fragments are
    carried over to the next shard unless all their windows are duplicates.
    """
    carryover = []
    for batch in coalesce_batches(batches, "text", shard_bytes):
        yield batch.filter(batch["text"].is_null()).select(["block", "verdicts"])
        shard = pa.concat_batches(
            [*carryover, batch.filter(batch["text"].is_valid())]
        ).sort_by("doc_id")
        window_counts = pc.binary_length(shard["text"]).to_numpy() - length + 1
        fragment_idx = np.repeat(np.arange(len(shard)), window_counts)
        first_windows = lengths_to_bounds(window_counts)[:-1]
        doc_ranks = _doc_id_sort_keys(shard["doc_id"])[fragment_idx]
        is_duplicate = (
            doc_ranks[find_first_equal_windows(shard["text"], length)] < doc_ranks
        )

        runs = run_bounds(fragment_idx, is_duplicate)
        run_starts = runs[:-1][is_duplicate[runs[:-1]]]
        counts = np.diff(runs)[is_duplicate[runs[:-1]]]
        starts = (shard["start"].to_numpy() - first_windows)[
            fragment_idx[run_starts]
        ] + run_starts
        blocks = shard["block"].to_numpy()[fragment_idx[run_starts]]
        block_order = np.argsort(blocks)
        bounds = run_bounds(blocks[block_order])
        matches = _pack_matches(
            starts[block_order], counts[block_order], np.zeros_like(counts), bounds
        )
        yield pa.record_batch(
            {"block": blocks[block_order][bounds[:-1]], "verdicts": matches}
        )
        in_last_route = shard["route"].to_numpy() == batch["route"][-1].as_py()
        carryover = [
            shard.filter(
                in_last_route & ~np.logical_and.reduceat(is_duplicate, first_windows)
            )
        ]
