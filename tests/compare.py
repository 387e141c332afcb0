"""Helpers for comparing Spark results with DuckDB or plain Python results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "posts",
    "raw_posts",
    "feed_lines",
    "post_updates",
    "post_deletes",
    "mention_labels",
    "searches",
    "watch_areas",
    "watch_terms",
)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    return tuple(map(_normalise_value, value)) if isinstance(value, list) else value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as nested tuples in a deterministic order, with timestamps converted to naive UTC."""
    table = _as_arrow(result)

    def sort_key(row: tuple) -> list:
        # Sort on float columns last, so rounding differences cannot reorder rows that differ in other columns.
        ordered_fields = sorted(
            zip(map(pa.types.is_floating, table.schema.types), range(len(row)), row)
        )
        return [
            (value is not None, repr(value) if isinstance(value, tuple) else value)
            for *_, value in ordered_fields
        ]

    return sorted(map(_normalise_value, table.to_pylist()), key=sort_key)


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _as_arrow(result)
    expected_table = _as_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
