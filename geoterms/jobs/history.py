"""Build a history table of post timestamps and locations, and query it for point-in-time counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import points
from geoterms.operators import history
from geoterms.operators.counting import region_count
from geoterms.session import materialize
from geoterms.sources.post_table import organise, post_table


def build_history(
    posts: DataFrame, updates: DataFrame, delete_notices: DataFrame, destination: str
) -> DataFrame:
    """Write the output of :func:`~geoterms.operators.history.build_post_history` and read it back.

    The history table uses the same layout as a post table.
    """
    table = post_table(posts.sparkSession, destination)
    table.replace(
        organise(
            materialize(
                history.with_location(
                    history.build_post_history(posts, updates, delete_notices)
                )
            )
        )
    )
    return table.read().select(
        "record_id", "valid_from", "valid_to", "timestamp", *points.lon_lat_columns()
    )


def region_count_as_of(
    spark: SparkSession, history_path: str, *, as_of: float, **region: float
) -> DataFrame:
    """Compute :func:`~geoterms.region_count` from the history table, as of the epoch second ``as_of``."""
    snapshot = history.as_of(
        post_table(spark, history_path).read(),
        F.timestamp_micros(F.lit(round(as_of * 1_000_000))),
    )
    return region_count(snapshot, **region)
