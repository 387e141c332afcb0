"""External post sources and sinks: catalog tables, other file formats, or any store with a Spark connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.sources.post_table import drop_layout_columns
from geoterms.sources.schemas import SEARCHED_FIELDS, conform


def conform_posts(df: DataFrame) -> DataFrame:
    """Cast the searched fields (text, hashtags, timestamp, location) to their types, adding missing ones as null."""
    return conform(df, SEARCHED_FIELDS)


def read_external(spark: SparkSession, source_format: str, **options: str) -> DataFrame:
    """Read posts from a Spark data source, e.g. ``read_external(spark, "orc", path=...)``."""
    return conform_posts(spark.read.format(source_format).options(**options).load())


def append_external(posts: DataFrame, sink_format: str, **options: str) -> None:
    """Append posts, without layout columns, to a Spark data sink. Retries may duplicate rows, depending on the sink."""
    drop_layout_columns(posts).write.format(sink_format).options(**options).mode(
        "append"
    ).save()
