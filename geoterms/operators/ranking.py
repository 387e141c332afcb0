"""Top-N rows and exact quantiles per group, without shuffling an entire group to one task."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.operators.joins import lookup_join
from geoterms.session import materialize


def top_n_per_group(
    df: DataFrame, group_col: str, order: list[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    For limits up to 1,000, Spark reduces each partition to its local top rows before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def exact_quantile(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    quantile: Fraction,
    bucket: Column,
) -> DataFrame:
    """Return the smallest value per group whose cumulative weight is at least ``quantile`` of the total.

    ``bucket`` must be a coarse, non-decreasing function of the value. A histogram finds the bucket containing the
    quantile, and only that bucket's distinct values are sorted. ``df`` is scanned twice.
    """
    group_window = Window.partitionBy(group_col)

    def reaches_quantile(cumulative_weight: Column) -> Column:
        return (
            cumulative_weight * quantile.denominator
            >= F.col("_total") * quantile.numerator
        )

    bucketed = df.select(group_col, value_col, weight_col, bucket.alias("_bucket"))
    quantile_buckets = materialize(
        bucketed.groupBy(group_col, "_bucket")
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn("_total", F.sum("_weight").over(group_window))
        .withColumn(
            "_before",
            F.sum("_weight").over(group_window.orderBy("_bucket")) - F.col("_weight"),
        )
        .filter(
            ~reaches_quantile(F.col("_before"))
            & reaches_quantile(F.col("_before") + F.col("_weight"))
        )
    )
    return (
        lookup_join(bucketed, quantile_buckets, [group_col, "_bucket"])
        .groupBy(group_col, value_col, "_before", "_total")
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn(
            "_reached",
            F.col("_before") + F.sum("_weight").over(group_window.orderBy(value_col)),
        )
        .filter(reaches_quantile(F.col("_reached")))
        .groupBy(group_col)
        .agg(F.min(value_col).alias(value_col))
    )
