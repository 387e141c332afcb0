"""Data quality checks on raw feed lines (``file_name``, ``line``) before loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geoterms.operators.joins import lookup_join
from geoterms.operators.normalize import coalesce_raw_location, delivered_time
from geoterms.session import materialize
from geoterms.sources import feed

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def build_validation_report(lines: DataFrame) -> DataFrame:
    """Count blank lines, malformed lines, notices, posts, and posts without a usable timestamp or location per file."""
    notice_schema = StructType(
        [StructField(name, StringType()) for name in feed.NOTICE_FIELDS]
    )
    is_object = F.col("is_object")
    is_blank = F.col("is_blank")
    is_notice = F.coalesce(*feed.NOTICE_FIELDS).isNotNull()
    is_post = is_object & ~is_notice
    return (
        feed.parse_lines(lines, notice_schema)
        .withColumns(
            {"is_object": F.isnotnull("post"), "is_blank": feed.is_blank(F.col("line"))}
        )
        .select("file_name", "is_object", "is_blank", "post.*")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_blank).alias("blank"),
            F.count_if(~is_blank & ~is_object).alias("malformed"),
            F.count_if(is_notice).alias("notices"),
            F.count_if(is_post).alias("post_count"),
            F.count_if(is_post & delivered_time().isNull()).alias("without_time"),
            F.count_if(is_post & coalesce_raw_location().isNull()).alias(
                "without_place"
            ),
        )
    )


def _mask_json_values(line: Column) -> Column:
    """Replace JSON string values with empty strings and numbers with 0, preserving the keys."""
    strings_masked = F.regexp_replace(
        line, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")', "$1$2$3"
    )
    return F.regexp_replace(
        strings_masked,
        rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)[\d-][\d.eE+-]*+',
        r"$1\0",
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each field ``path`` and ``json_type`` in the feed.

    A path with multiple types indicates a conflict between collectors, which schema inference would hide through type
    widening. Lines are grouped by JSON shape, and only distinct shapes are flattened, level by level to any depth.
    """
    line = F.col("line")
    path = F.col("path")
    value = F.col("value")
    objects = lines.filter(feed.is_json_object(line))
    shapes = materialize(
        objects.groupBy(
            "file_name", F.btrim(_mask_json_values(line), F.lit(" \t")).alias("value")
        ).count()
    )
    shapes = shapes.withColumn("shape", F.md5("value"))

    def build_child(suffix: Column, text: Column) -> Column:
        return F.struct(F.concat(path, suffix).alias("path"), text.alias("value"))

    # Parsing children as strings preserves their JSON text, and both values of a duplicate key are retained.
    fields = F.map_entries(F.from_json(value, "MAP<STRING, STRING>"))
    children = F.when(
        value.startswith("{"),
        F.transform(
            fields,
            lambda entry: build_child(F.concat(F.lit("."), entry.key), entry.value),
        ),
    ).otherwise(
        F.transform(
            F.from_json(value, "ARRAY<STRING>"),
            lambda text: build_child(F.lit("[]"), text),
        )
    )
    json_type = (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value == "0", "number")
        .otherwise("boolean")
    )
    pending = shapes.select("shape", F.lit("").alias("path"), "value").distinct()
    levels = []
    while not levels or not pending.isEmpty():
        levels.append(
            materialize(pending.select("shape", F.inline(F.array_distinct(children))))
        )
        pending = levels[-1].filter(json_type.isin("object", "array"))
    flattened = reduce(DataFrame.union, levels)
    path_types = flattened.select(
        "shape", F.substr(path, F.lit(2)).alias("path"), json_type.alias("json_type")
    ).distinct()
    return (
        lookup_join(shapes.drop("value"), materialize(path_types), "shape")
        .groupBy("path", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
