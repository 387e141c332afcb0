"""Helpers for combining boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))
