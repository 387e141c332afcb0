"""Incrementally maintain token totals by source, language and tokenizer version without recounting the corpus.

The ledger stores signed entries: +1 inserts a count, and -1 retracts one that is deleted or updated. A batch's entries
and per-group aggregates are committed atomically with a single rename, under the batch name, so an interrupted batch
has no effect and retries are idempotent. Totals are read from the aggregates only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.llm.batches import Batches, split_batches
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.passes import limit_batch_bytes
from geoterms.llm.word_cache import CHUNK_BYTES, make_batch_encoder
from geoterms.session import materialize, register_pickle_by_value
from geoterms.sources.table import Table

register_pickle_by_value(__name__)

GROUP = ["source", "lang", "tokenizer"]
TOKEN_COUNTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT"
)

_ENTRY_COLUMNS = ["doc_id", *GROUP, "n_tokens"]
_SUMS = "sums"


def tokenizer_version(vocabulary: Vocabulary) -> str:
    """Return the vocabulary's file name and content hash, so an edited vocabulary is never mixed with the old one."""
    return f"{vocabulary.name}@{hashlib.sha256(vocabulary.content).hexdigest()[:8]}"


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count each row's tokens with each vocabulary. The result has schema ``TOKEN_COUNTS_SCHEMA``.

    Null or empty texts have zero tokens, long texts are not truncated, and empty input produces no rows.
    """
    limit_batch_bytes(documents.sparkSession)
    files = {
        tokenizer_version(vocabulary): (vocabulary.name, vocabulary.content)
        for vocabulary in vocabularies
    }
    broadcast_files = documents.sparkSession.sparkContext.broadcast(files)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in split_batches(batches, limit=CHUNK_BYTES):
            encode = encode or make_batch_encoder(
                [Vocabulary(*file) for file in broadcast_files.value.values()]
            )
            for version, ids in zip(broadcast_files.value, encode(chunk["text"])):
                metadata = chunk.drop_columns(["text"]).append_column(
                    "tokenizer", pa.repeat(version, len(chunk))
                )
                yield metadata.append_column(
                    "n_tokens", ids.value_lengths().cast(pa.int64())
                )

    string_cols = (F.col(name).cast("string") for name in ("source", "lang", "text"))
    return documents.select(F.col("doc_id").cast("long"), *string_cols).mapInArrow(
        count_partition, TOKEN_COUNTS_SCHEMA
    )


class TokenLedger:
    """A token count ledger stored in a directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = Table(spark, path)

    def commit(
        self,
        batch_name: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of upserts and deletes. Do nothing and return False if ``batch_name`` is already committed.

        ``counts``, as returned by :func:`count_tokens`, is upserted on ``doc_id`` and ``tokenizer``, updating the token
        count, source and language. Duplicate keys keep the largest count. The ``doc_id`` values in ``deleted`` are
        removed for all tokenizers, even if the same batch upserts them; unknown ids are ignored. Rows with a null
        ``doc_id`` are always appended and cannot be retracted. A null source or language forms its own group, and a
        null count is treated as 0.
        """
        if self._table.has_load(batch_name):
            return False
        empty_df = self._spark.createDataFrame([], TOKEN_COUNTS_SCHEMA).limit(0)
        typed_cols = (
            F.col(field.name).cast(field.dataType) for field in empty_df.schema
        )
        counts = (
            empty_df
            if counts is None
            else materialize(counts.select(*typed_cols).fillna({"n_tokens": 0}))
        )
        deleted = (
            (empty_df if deleted is None else deleted)
            .select(F.col("doc_id").cast("long"))
            .distinct()
        )

        has_id = F.col("doc_id").isNotNull()
        max_record = F.max(F.struct("n_tokens", "source", "lang")).alias("largest")
        deduplicated = (
            counts.filter(has_id)
            .groupBy("doc_id", "tokenizer")
            .agg(max_record)
            .select("*", "largest.*")
        )
        upserts = (
            deduplicated.join(deleted, "doc_id", "left_anti")
            .select(*_ENTRY_COLUMNS)
            .union(counts.filter(~has_id))
        )
        entries = upserts.withColumn("sign", F.lit(1))
        if self._table.exists():
            entries = entries.union(self._retractions(counts, deleted))
        return self._table.append(**_prepare_load(entries), name=batch_name)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``, omitting empty groups."""
        if not self._table.exists():
            return _aggregate_entries(
                self._spark.createDataFrame([], f"{TOKEN_COUNTS_SCHEMA}, sign BIGINT")
            )
        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
        return (
            self._table.attachment(_SUMS)
            .groupBy(*GROUP)
            .agg(*sums)
            .filter(F.col("n_documents") != 0)
        )

    def compact(self) -> None:
        """Compact the history to the current counts, preserving totals and committed batch names."""
        self._table.replace(**_prepare_load(self._table.read()))

    def _retractions(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return the entries a batch supersedes, with signs negated. Only files in the batch's id range are read."""
        upsert_keys = counts.select("doc_id", "tokenizer", F.lit(False).alias("gone"))
        changes = (
            upsert_keys.union(deleted.select("doc_id", F.lit(None), F.lit(True)))
            .distinct()
            .alias("new")
        )
        min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        history = (
            self._table.read()
            .filter(F.col("doc_id").between(F.lit(min_id), F.lit(max_id)))
            .alias("old")
        )
        is_superseded = F.expr(
            "old.doc_id = new.doc_id AND (new.gone OR old.tokenizer <=> new.tokenizer)"
        )
        return history.join(changes, is_superseded, "left_semi").select(
            *_ENTRY_COLUMNS, -F.col("sign")
        )


def _prepare_load(entries: DataFrame) -> dict:
    """Build the table write arguments: non-zero net entries sorted by ``doc_id``, and their per-group aggregates."""
    net_df = materialize(
        entries.groupBy(*_ENTRY_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )
    return {
        "rows": net_df.orderBy("doc_id"),
        "attachments": {_SUMS: _aggregate_entries(net_df)},
    }


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    net_tokens = F.sum(F.col("sign") * F.col("n_tokens"))
    return entries.groupBy(*GROUP).agg(
        F.sum("sign").alias("n_documents"), net_tokens.alias("n_tokens")
    )
