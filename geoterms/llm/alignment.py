"""Token alignment between two vocabularies, as needed for model distillation or embedding transfer.

A document is split into byte ranges, each range yields a :class:`~geoterms.llm.fragments.Fragment`, and the fragments
are composed. The ranges of a long document are distributed across the cluster and composed by tree reduction, with one
shuffle per level. A short document has a single range and is never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches,
    from_binary,
    ranges,
    run_bounds,
    to_lists,
)
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.fragments import (
    ID_BYTES,
    ID_TYPE,
    Aligner,
    Fragment,
    split_byte_ranges,
    respects_word_boundaries,
)
from geoterms.llm.passes import limit_batch_bytes, stage_to_parquet
from geoterms.operators.joins import lookup_join
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GROUP_COLUMNS = ["a_ids", "b_ids", "sizes"]
_POSITION_COLUMNS = ["doc_id", "serial", "place"]
_POSITION_SCHEMA = "doc_id BIGINT, serial BIGINT, place BIGINT"
_GROUPS_SCHEMA = "doc_id BIGINT, a_ids BINARY, b_ids BINARY, sizes BINARY"
_FRAGMENT_SCHEMA = ", ".join(
    [
        _POSITION_SCHEMA,
        *(f"{name} BINARY" for name in Fragment._fields[:-1]),
        "faithful BOOLEAN",
    ]
)
_RANGES_PER_TASK = 256
_ID_BITS = 22
_ID_MASK = (1 << _ID_BITS) - 1
_LARGE_GROUP_LINKS = 256


def align_tokens(
    documents: DataFrame,
    vocab_a: Vocabulary,
    vocab_b: Vocabulary,
    *,
    chunk_bytes: int = 32 << 10,
    fan_in: int = 16,
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with both vocabularies and group the tokens by shared boundaries.

    Returns each row's ``doc_id``, a unique ``row_id``, its ``a_ids`` and ``b_ids``, and the ``sizes`` of its groups in
    order: the number of A tokens, then the number of B tokens. All three arrays are encoded as little-endian uint32.
    Special token strings are treated as plain text. ``chunk_bytes`` and ``fan_in`` affect execution, not the result.

    A text has no tokens if it is null or empty, or if either vocabulary cannot round-trip it byte for byte. Duplicate
    rows and null ids are treated as ordinary documents, and an empty input gives an empty result.
    """
    if min(chunk_bytes, fan_in) < 2:
        raise ValueError("chunk_bytes and fan_in must be at least 2")
    for vocabulary in (vocab_a, vocab_b):
        if not respects_word_boundaries(vocabulary):
            raise ValueError(
                f"{vocabulary.name} has tokens that span words, so its texts cannot be cut"
            )
    spark = documents.sparkSession
    limit_batch_bytes(spark)
    vocabularies = spark.sparkContext.broadcast((vocab_a, vocab_b))
    prefixed_text = (
        F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
        .otherwise("")
        .cast("binary")
    )
    texts = documents.select(F.col("doc_id").cast("long"), prefixed_text.alias("text"))
    is_long = F.length("text") > chunk_bytes

    def align_short_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies.value)
        for chunk in split_batches(batches):
            ends = pc.binary_length(chunk["text"]).to_numpy()
            yield _finalize_fragments(
                chunk["doc_id"],
                aligner.fragments(chunk["text"], np.zeros_like(ends), ends),
            )

    def align_ranges(batches: Batches) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies.value)
        for chunk in split_batches(batches):
            range_fragments = aligner.fragments(
                chunk["text"], chunk["start"].to_numpy(), chunk["end"].to_numpy()
            )
            yield _fragments_to_batch(chunk, list(range_fragments))

    aligned = texts.filter(~is_long).mapInArrow(align_short_documents, _GROUPS_SCHEMA)
    byte_ranges = stage_to_parquet(
        _split_into_byte_ranges(texts.filter(is_long), chunk_bytes, fan_in), "ranges"
    )
    for height, count in byte_ranges.groupBy("height").count().collect():
        repartitioned = byte_ranges.filter(F.col("height") == height).repartition(
            1 + count // _RANGES_PER_TASK, "serial", "place"
        )
        fragments = repartitioned.mapInArrow(align_ranges, _FRAGMENT_SCHEMA)
        for _ in range(height - 1):
            siblings = fragments.withColumn(
                "parent", F.floor(F.col("place") / fan_in)
            ).groupBy("serial", "parent")
            fragments = siblings.applyInArrow(_compose_siblings, _FRAGMENT_SCHEMA)
        aligned = aligned.union(
            fragments.groupBy("serial").applyInArrow(_compose_document, _GROUPS_SCHEMA)
        )
    return stage_to_parquet(
        aligned.withColumn("row_id", F.monotonically_increasing_id()), "alignments"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each ``a_id`` and ``b_id`` share a group.

    ``is_best`` flags the pairs with the highest count for each A id, including ties. These map one vocabulary to the other.
    """
    counts = stage_to_parquet(
        _count_links_by_row(aligned)
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents")),
        "link-counts",
    )
    max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    is_best = (F.col("documents") == F.col("highest")).alias("is_best")
    return lookup_join(counts, max_counts, "a_id").select(*counts.columns, is_best)


def score_links(aligned: DataFrame) -> DataFrame:
    """Count links (``n_links``) and best links (``n_best``) per ``row_id``, and sum :func:`link_counts` as ``count_sum``.

    A link pairs an A token occurrence with a B token occurrence in the same group. A document without tokens gets zeros.
    """
    links = F.col("links")
    scores = {
        "n_links": links,
        "n_best": F.when(F.col("is_best"), links),
        "count_sum": links * F.col("documents"),
    }
    scored = lookup_join(
        _count_links_by_row(aligned), link_counts(aligned), ["a_id", "b_id"], "left"
    )
    return scored.groupBy("row_id").agg(
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in scores.items())
    )


def describe_alignments(aligned: DataFrame) -> DataFrame:
    """Return each row's ids, ``n_a``, ``n_b``, ``n_groups``, and a hash of its groups serialized as ``a1,a2|b1;a3|b2,b3``.

    ``groups_sha256`` is empty for a document without tokens.
    """

    def count_elements(name: str, width: int = 1) -> Column:
        return (F.length(name) / (width * ID_BYTES)).cast("long")

    def add_digests(batches: Batches) -> Iterator[pa.RecordBatch]:
        id_strings = np.zeros(0, "S8")
        for chunk in split_batches(batches, "a_ids"):
            ids, delimiters, bounds = _flatten_for_serialization(chunk)
            if len(id_strings) <= ids.max(initial=0):
                id_strings = np.arange(
                    1 << int(ids.max(initial=0)).bit_length()
                ).astype("S8")
            serialized = id_strings.view(np.uint64).take(ids)
            serialized.view(np.uint8)[7::8] = delimiters
            texts = (
                serialized[start:end].tobytes().translate(None, b"\0")[:-1]
                for start, end in pairwise(bounds)
            )
            digests = pa.array(
                [hashlib.sha256(text).hexdigest() if text else "" for text in texts]
            )
            yield chunk.drop_columns(_GROUP_COLUMNS).append_column(
                "groups_sha256", digests
            )

    counts = {
        "n_a": count_elements("a_ids"),
        "n_b": count_elements("b_ids"),
        "n_groups": count_elements("sizes", 2),
    }
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in ("row_id", "doc_id", *counts)),
            "groups_sha256 STRING",
        ]
    )
    return (
        aligned.select("row_id", "doc_id", *_GROUP_COLUMNS)
        .withColumns(counts)
        .mapInArrow(add_digests, schema)
    )


def _split_into_byte_ranges(
    texts: DataFrame, chunk_bytes: int, fan_in: int
) -> DataFrame:
    """Return one row per byte range, with a document key (``serial``), range index (``place``) and tree ``height``."""
    int_columns = [*_POSITION_COLUMNS, "height", "start", "end"]
    schema = pa.schema(
        [*((name, pa.int64()) for name in int_columns), ("text", pa.binary())]
    )

    def split_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            rows = []
            for document in chunk.to_pylist():
                byte_ranges = split_byte_ranges(document["text"], chunk_bytes)
                height = 1
                while fan_in**height < len(byte_ranges):
                    height += 1
                for range_index, (context, start, end) in enumerate(byte_ranges):
                    rows.append(
                        dict(
                            document,
                            place=range_index,
                            height=height,
                            start=start,
                            end=end,
                            text=context,
                        )
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    keyed_texts = texts.withColumn("serial", F.monotonically_increasing_id())
    return keyed_texts.mapInArrow(
        split_documents,
        ", ".join([*(f"{name} BIGINT" for name in int_columns), "text BINARY"]),
    )


def _fragments_to_batch(
    positions: pa.RecordBatch, fragments: list[Fragment]
) -> pa.RecordBatch:
    *binary_fields, is_lossless = zip(*fragments)
    columns = (
        *positions.select(_POSITION_COLUMNS).columns,
        *(pa.array(field, pa.binary()) for field in binary_fields),
        pa.array(is_lossless),
    )
    return pa.record_batch(list(columns), [*_POSITION_COLUMNS, *Fragment._fields])


def _compose_fragments(rows: pa.Table) -> Fragment:
    sorted_rows = rows.sort_by("place").select(Fragment._fields).to_pylist()
    return reduce(Fragment.then, (Fragment(**fields) for fields in sorted_rows))


def _compose_siblings(siblings: pa.Table) -> pa.Table:
    [parent] = (
        siblings.slice(0, 1)
        .select(["doc_id", "serial", "parent"])
        .rename_columns(_POSITION_COLUMNS)
        .to_batches()
    )
    return pa.table(_fragments_to_batch(parent, [_compose_fragments(siblings)]))


def _compose_document(fragments: pa.Table) -> pa.Table:
    return pa.table(
        _finalize_fragments(
            fragments["doc_id"][:1].combine_chunks(), [_compose_fragments(fragments)]
        )
    )


def _finalize_fragments(
    doc_ids: pa.Array, fragments: Iterable[Fragment]
) -> pa.RecordBatch:
    binary_fields = zip(*(fragment.groups() for fragment in fragments))
    return pa.record_batch(
        [doc_ids, *(pa.array(field, pa.binary()) for field in binary_fields)],
        ["doc_id", *_GROUP_COLUMNS],
    )


def _count_links_by_row(aligned: DataFrame) -> DataFrame:
    """Count ``links`` per ``row_id``, ``a_id`` and ``b_id``. A document without links gets one row of nulls."""

    def list_links(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "a_ids"):
            keys, counts = _count_links(chunk)
            ids = (
                (keys >> shift & _ID_MASK).astype(np.int32) for shift in (_ID_BITS, 0)
            )
            bounds = np.searchsorted(keys, np.arange(len(chunk) + 1) << 2 * _ID_BITS)
            list_columns = (to_lists(values, bounds) for values in (*ids, counts))
            yield pa.record_batch(
                [chunk["row_id"], *list_columns], ["row_id", "a_id", "b_id", "links"]
            )

    schema = "row_id BIGINT, a_id ARRAY<INT>, b_id ARRAY<INT>, links ARRAY<BIGINT>"
    link_arrays = aligned.select("row_id", *_GROUP_COLUMNS).mapInArrow(
        list_links, schema
    )
    exploded = link_arrays.select(
        "row_id", "b_id", "links", F.posexplode_outer("a_id").alias("at", "a_id")
    )
    return exploded.select(
        "row_id", "a_id", *(F.get(name, "at").alias(name) for name in ("b_id", "links"))
    )


def _unpack_groups(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the flattened A ids and B ids, the A and B token counts per group, and the bounds of each row's groups."""
    sizes, bounds = from_binary(chunk["sizes"], ID_TYPE)
    a_ids, b_ids = (from_binary(chunk[name], ID_TYPE)[0] for name in ("a_ids", "b_ids"))
    return (
        a_ids,
        b_ids,
        sizes[::2].astype(np.int64),
        sizes[1::2].astype(np.int64),
        bounds // 2,
    )


def _count_links(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct bit-packed (row, A id, B id) keys and the link count of each.

    In repetitive text the token boundaries may never coincide, so large groups pair only their distinct ids and
    multiply the counts.
    """
    a_ids, b_ids, a_sizes, b_sizes, bounds = _unpack_groups(chunk)
    a_starts = lengths_to_bounds(a_sizes)
    b_starts = lengths_to_bounds(b_sizes)
    is_large = a_sizes * b_sizes > _LARGE_GROUP_LINKS
    key_prefixes = (
        np.repeat(np.arange(len(chunk)) << 2 * _ID_BITS, np.diff(a_starts[bounds]))
        | a_ids.astype(np.int64) << _ID_BITS
    )
    links_per_token = np.repeat(np.where(is_large, 0, b_sizes), a_sizes)
    keys = np.repeat(key_prefixes, links_per_token) | b_ids.take(
        ranges(np.repeat(b_starts[:-1], a_sizes), links_per_token)
    )
    partial_counts = [np.unique(keys, return_counts=True)]
    if not is_large.any():
        return partial_counts[0]
    for group in np.flatnonzero(is_large):
        a_keys, a_counts = np.unique(
            key_prefixes[a_starts[group] : a_starts[group + 1]], return_counts=True
        )
        b_keys, b_counts = np.unique(
            b_ids[b_starts[group] : b_starts[group + 1]], return_counts=True
        )
        partial_counts.append(
            ((a_keys[:, None] | b_keys).ravel(), np.outer(a_counts, b_counts).ravel())
        )
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    run_starts = run_bounds(keys[order])[:-1]
    return keys[order][run_starts], np.add.reduceat(counts[order], run_starts)


def _flatten_for_serialization(
    chunk: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids in group order (A before B in each group), the delimiter after each id, and the row bounds."""
    a_ids, b_ids, a_sizes, b_sizes, bounds = _unpack_groups(chunk)
    a_starts = lengths_to_bounds(a_sizes)
    b_starts = lengths_to_bounds(b_sizes)
    starts = a_starts + b_starts
    ids = np.empty(starts[-1], np.int64)
    delimiters = np.full(starts[-1], ord(","), np.uint8)
    ids[np.arange(len(a_ids)) + np.repeat(b_starts[:-1], a_sizes)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(a_starts[1:], b_sizes)] = b_ids
    delimiters[starts[:-1] + a_sizes - 1], delimiters[starts[1:] - 1] = ord("|"), ord(
        ";"
    )
    return ids, delimiters, starts[bounds]
