"""Helpers for building complex column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FAN_OUT = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside array functions Spark would re-evaluate it per use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(
    values: Column,
    initial: Column,
    merge: Callable[[Column, Column], Column],
    *,
    levels: int = 2,
) -> Column:
    """Compute an inclusive prefix scan: the accumulator after applying ``merge(acc, value)`` to each array element.

    Appending to an array copies it, so results are accumulated in small, nested blocks to limit copying.
    """
    if not levels:
        states = F.aggregate(
            values,
            F.array(initial),
            lambda acc, value: F.array_append(acc, merge(_last_element(acc), value)),
        )
        return F.slice(states, 2, F.size(values))

    def append_block(acc: Column, block: Column) -> Column:
        return F.array_append(
            acc,
            array_scan(
                block, _last_element(_last_element(acc)), merge, levels=levels - 1
            ),
        )

    def scan_blocks(values: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_FAN_OUT**levels)
        )
        blocks = F.transform(
            block_starts, lambda start: F.slice(values, start, _FAN_OUT**levels)
        )
        return F.slice(
            F.flatten(F.aggregate(blocks, F.array(F.array(initial)), append_block)),
            2,
            F.size(values),
        )

    return let(values, scan_blocks)


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_each(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of ``pattern`` in ``text`` with the nth element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")
