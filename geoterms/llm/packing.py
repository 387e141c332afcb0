"""Pack documents into training sequences using the minimum bin slack heuristic.

Each bin takes the longest remaining piece, and then the combination of other lengths that fills it best, found by
subset-sum dynamic programming on a bitset (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal length are
interchangeable, so the search needs only the length histogram, whose size is bounded by the capacity for any corpus. A
combination is reused as often as the counts allow. Spark then ranks the pieces of each length and assigns each one a
sequence and an offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches,
    segment_positions,
    to_binary,
)
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.passes import limit_batch_bytes, stage_to_parquet
from geoterms.llm.word_cache import CHUNK_BYTES, make_batch_encoder
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise rows of ``doc_id`` and ``text`` once, staging them as pieces of at most ``capacity`` token ids.

    ``end_id`` is appended to every document, so a null or empty text yields only that id. Only documents longer than
    the capacity are split; all their pieces are full except possibly the first. Every row is tokenised, even if its id
    is null or duplicated. The output columns are ``doc_id``, ``piece`` (from 0), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Empty input gives no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_batch_bytes(documents.sparkSession)
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        (vocabulary.name, vocabulary.content)
    )

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in split_batches(batches, limit=CHUNK_BYTES):
            encode = encode or make_batch_encoder(
                [Vocabulary(*broadcast_vocabulary.value)]
            )
            [encoded] = encode(chunk["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
            ).astype("<u4")
            piece_counts = token_counts // capacity + 1
            doc_index = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_index = segment_positions(piece_counts)
            ends = (token_counts % capacity + 1)[doc_index] + piece_index * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(ids, lengths_to_bounds(lengths)),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stage_to_parquet(
        texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA), "pieces"
    )


def pack_pieces(pieces: DataFrame, *, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``, preserving other columns.

    Sequences are numbered from 0 and filled without gaps. Assignments are independent of row order and partitioning,
    except that rows equal in all three columns may swap. Raises ``ValueError`` for a length outside 1 to ``capacity``.
    Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Rank the n pieces of each length in about sqrt(n) shards, limiting both windows to about sqrt(n) rows per partition.
    shard_counts = [(size, isqrt(count)) for size, count in histogram.items()]
    shards = F.broadcast(
        spark.createDataFrame(_build_integer_table(shard_counts, ["length", "shards"]))
    )
    payload = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    rows = pieces.select(length, payload.alias("row")).join(shards, "length")
    rows = rows.select(
        "length",
        "row",
        F.pmod(F.xxhash64("row.doc_id", "row.piece"), "shards").alias("shard"),
    )
    start_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_starts = (
        rows.groupBy("length", "shard")
        .count()
        .select("length", "shard", start_rank.alias("before"))
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = rows.withColumn("in_shard", rank_in_shard).join(
        shard_starts, ["length", "shard"]
    )

    slots = F.broadcast(
        spark.createDataFrame(
            _build_integer_table(list(_plan_slots(histogram, capacity)), _SLOT_COLUMNS)
        )
    )
    rank = F.col("before") + F.col("in_shard")
    assigned = ranked.join(slots, "length").filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    return assigned.withColumn("turn", rank - F.col("first_rank")).select(
        "row.*",
        F.expr("first_sequence + turn DIV per_sequence").alias("sequence_id"),
        F.expr("first_offset + turn % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_minimum_slack_packing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of lengths, each with the number of bins that use it, until the histogram is exhausted."""
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        combination = Counter([longest]) + find_best_fit_combination(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield combination, num_bins


def find_best_fit_combination(available: Mapping[int, int], max_total: int) -> Counter:
    """Return the lengths, within their ``available`` counts, with the largest sum not exceeding ``max_total``.

    Bit s of the bitset is set if sum s is reachable. Lengths are added in the given order until an exact fit is found,
    so passing the longest first saves short pieces for the bins that need them.
    """
    reachable = 1
    mask = (2 << max_total) - 1
    steps = []
    for length, count in available.items():
        if reachable >> max_total:
            break
        for _ in range(min(count, max_total // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & mask
    total = reachable.bit_length() - 1
    chosen = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and the starting position for each length in each combination.

    Using a combination at least halves some length's count, and leaves it below the capacity, so there are at most
    about capacity * log2(capacity) combinations.
    """
    next_rank, sequence_id = Counter(), 0
    for combination, num_bins in plan_minimum_slack_packing(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * count, count, sequence_id, offset
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins


def _build_integer_table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)
