"""Helpers for full-table passes: staging intermediate results and summing per-partition counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.llm.batches import Batches
from geoterms.session import scratch_path, register_pickle_by_value
from geoterms.sources.files import Storage, escape_glob

register_pickle_by_value(__name__)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CELLS = [f"cell_{i}" for i in range(8)]
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": 16 << 20,
}


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and by default a batch of documents is tens of megabytes. The
    setting is not restored afterwards, because Spark reads it only when a result is computed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back. The files are removed at exit.

    Like a checkpoint, the result survives executor loss, but later passes read only the columns that they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**_STAGE_OPTIONS).parquet(path)
    Storage(spark, path).remove_at_exit(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def sum_partition_arrays(
    df: DataFrame,
    accumulate: Callable[[Batches, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-partition arrays of a fixed ``shape``, each filled in place by ``accumulate(batches, array)``.

    Only non-zero chunks are shuffled, and the driver receives a single array regardless of the number of partitions.
    """
    size = math.prod(shape)
    chunked_shape = (math.ceil(size / len(_CELLS)), len(_CELLS))

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(chunked_shape)
        accumulate(batches, counts.ravel()[:size].reshape(shape))
        nonzero_chunks = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_chunks, *counts[nonzero_chunks].T], ["strip", *_CELLS]
        )

    partial_sums = df.mapInArrow(
        aggregate_partition,
        ", ".join(["strip BIGINT", *(f"{cell} DOUBLE" for cell in _CELLS)]),
    )
    summed = (
        partial_sums.groupBy("strip")
        .agg(*(F.sum(cell).alias(cell) for cell in _CELLS))
        .toArrow()
    )
    total = np.zeros(chunked_shape)
    for i, cell in enumerate(_CELLS):
        total[summed["strip"].to_numpy(), i] = summed[cell].to_numpy()
    return total.ravel()[:size].reshape(shape)
