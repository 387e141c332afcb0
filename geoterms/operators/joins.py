"""Joins between a large table and a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from geoterms.session import materialize

BROADCAST_LIMIT_SETTING = "spark.geoterms.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
KEY_ROWS_SETTING = "spark.geoterms.maxKeyRowsPerTask"
DEFAULT_KEY_ROWS = 2_000_000

_SAMPLES_PER_TASK = 100
_MAX_HOT_KEYS = 100_000
_STREAM_SALTS = 32
_GRID_BLOCKS = 32
_MAX_KEY_RANGES = 48


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame, *, copies: int = 1) -> bool:
    """Return whether the estimated size of ``df``, multiplied by ``copies``, is within the broadcast limit."""
    [(size_bytes,)] = df.agg(total_bytes(df)).collect()
    return (size_bytes or 0) * copies <= get_broadcast_limit(df.sparkSession)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the uncompressed size of ``df`` in bytes."""
    row_size = F.lit(8 * (len(df.schema) + 2))
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_size += F.zeroifnull(F.array_size(field.name)) * 8
        elif not isinstance(data_type, AtomicType):
            row_size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.sum(row_size)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`. Use for unique join keys, which cannot skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join that handles skewed join keys in ``df``.

    If ``lookup`` passes :func:`fits_broadcast`, it is broadcast to avoid shuffling ``df``. Otherwise this falls back
    to :func:`salted_join`. Pass ``small`` to reuse the result of an earlier size check.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) if small is None else small:
        return df.join(F.broadcast(lookup), join_keys, how)
    return salted_join(df, lookup, join_keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in ``df`` in proportion to its row count.

    Only the lookup rows of salted keys are replicated. A stream cannot be sampled for hot keys in advance, so all of
    its keys get the same number of salts.
    """
    if df.isStreaming:
        df, lookup = (
            side.withColumn("_salts", F.lit(_STREAM_SALTS)) for side in (df, lookup)
        )
    else:
        key_hash = F.xxhash64(
            *(F.col(name).cast(df.schema[name].dataType) for name in join_keys)
        )
        hot_keys = F.broadcast(_find_hot_keys(df.select(key_hash.alias("_key"))))
        df, lookup = (
            side.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
            for side in (df, lookup)
        )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts).drop(
        "_key", "_salts"
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_key", "_salts")
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Sample the hashed keys and return those with too many rows for one task, with their salt count in ``_salts``.

    This only affects partitioning: a hot key missed by the sample is still joined correctly.
    """
    max_rows_per_task = int(
        key_hashes.sparkSession.conf.get(KEY_ROWS_SETTING, str(DEFAULT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_TASK / max_rows_per_task)
    num_salts = (
        F.ceil(F.count("*") / (fraction * max_rows_per_task))
        .cast("int")
        .alias("_salts")
    )
    salt_counts = key_hashes.sample(fraction, seed=0).groupBy("_key").agg(num_salts)
    return materialize(
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def compute_key_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return up to a few dozen min/max ranges covering an integer join key, to filter a much larger table's scan."""
    buckets = [
        F.shiftright(F.col(column).cast("long"), bits) for bits in range(0, 64, 4)
    ]
    cardinalities = df.agg(
        *(F.hll_sketch_estimate(F.hll_sketch_agg(bucket)) for bucket in buckets)
    ).first()
    bucket = next(
        bucket
        for bucket, cardinality in zip(buckets, cardinalities)
        if cardinality <= _MAX_KEY_RANGES
    )
    return [
        (low, high)
        for _, low, high in df.groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    ]


def build_report_grid(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``df`` and ``keys`` as the base of a gap-free report.

    The result has exactly as many rows as the report. Keys are hashed into blocks and joined by block, so no single
    task holds them all.
    """
    bucketed_keys = keys.withColumn(
        "_block", F.pmod(F.hash(*keys.columns), F.lit(_GRID_BLOCKS))
    )
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(_GRID_BLOCKS - 1)))
    )
    return replicated.join(bucketed_keys, "_block").drop("_block")
