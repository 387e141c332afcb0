"""Merge a batch into a result table, reading and rewriting only the affected partitions.

Merges are idempotent by name: a merge returns False if its name has already been applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.functions.logic import any_of
from geoterms.operators.counting import sums
from geoterms.session import materialize
from geoterms.sources.result_table import ResultTable


def replace_rows(
    table: ResultTable, df: DataFrame, keys: DataFrame, *, name: str
) -> bool:
    """Replace the stored rows matching ``keys`` with ``df``. ``keys`` must include every key in ``df``."""
    if table.has_load(name):
        return False
    if not table.exists():
        return table.overwrite(df, [], name=name)
    partitions = table.partitions_of(keys)
    return table.overwrite(
        df.unionByName(table.read(partitions).join(keys, keys.columns, "anti")),
        partitions,
        name=name,
    )


def increment_counts(
    table: ResultTable, deltas: DataFrame, key_cols: Sequence[str], *, name: str
) -> bool:
    """Add ``deltas``, which may be negative, to the stored counts by key. Rows whose counts are all 0 are dropped."""
    count_cols = [column for column in deltas.columns if column not in key_cols]
    partitions = []

    def sum_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_cols)
            .agg(*sums(*count_cols))
            .filter(any_of(F.col(column) != 0 for column in count_cols))
        )

    if table.has_load(name):
        return False
    if table.exists():
        deltas = materialize(sum_by_key(deltas))
        partitions = table.partitions_of(deltas)
        deltas = deltas.unionByName(table.read(partitions))
    return table.overwrite(sum_by_key(deltas), partitions, name=name)
