"""Schemas the library depends on, and helpers for reconciling schemas from different sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from geoterms.functions import times


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_types(base: DataType, other: DataType) -> DataType:
    """Recursively extend ``base`` with struct fields found only in ``other``. ``base`` wins on type conflicts."""
    if isinstance(base, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(merge_types(base.elementType, other.elementType))
    if not (isinstance(base, StructType) and isinstance(other, StructType)):
        return base
    other_fields = {field.name.lower(): field for field in other}
    merged = [
        StructField(
            field.name,
            merge_types(
                field.dataType, other_fields.pop(field.name.lower(), field).dataType
            ),
        )
        for field in base
    ]
    return StructType(merged + list(other_fields.values()))


def types_conflict(left: DataType, right: DataType) -> bool:
    """Return whether any shared field, including nested fields, differs in type."""
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return types_conflict(left.elementType, right.elementType)
    if isinstance(left, StructType) and isinstance(right, StructType):
        right_fields = {field.name.lower(): field for field in right}
        return any(
            types_conflict(
                field.dataType, right_fields.get(field.name.lower(), field).dataType
            )
            for field in left
        )
    return left.simpleString() != right.simpleString()


POINT = _struct(type=StringType(), coordinates=ArrayType(DoubleType()))
ENTITIES = _struct(hashtags=ArrayType(_struct(text=StringType())))

# Raw fields used to derive a post's timestamp and location.
TIME_AND_LOCATION_SOURCES = _struct(
    timestamp_ms=StringType(), created_at=StringType(), coordinates=POINT, geo=POINT
)

# A raw input post. Timestamps are strings because collectors write them both as JSON numbers and as JSON strings.
RAW_POST = merge_types(
    _struct(
        text=StringType(), entities=ENTITIES, timestamp=StringType(), location=POINT
    ),
    TIME_AND_LOCATION_SOURCES,
)

# The fields of a stored post that searches read.
SEARCHED_FIELDS = _struct(
    text=StringType(), entities=ENTITIES, timestamp=TimestampType(), location=POINT
)

# The time and location fields of a stored post.
STORED_TIME_AND_LOCATION = merge_types(
    _struct(timestamp=TimestampType(), location=POINT), TIME_AND_LOCATION_SOURCES
)

# Fields present in every feed load, even if the source files lack them.
FEED_CORE = merge_types(
    _struct(id=LongType(), user=_struct(id=LongType()), lang=StringType()), RAW_POST
)

# All fields that the known collectors write, for loads that declare a schema instead of inferring one.
FEED = merge_types(
    FEED_CORE,
    _struct(
        user=_struct(screen_name=StringType(), followers_count=LongType()),
        entities=_struct(hashtags=ArrayType(_struct(indices=ArrayType(LongType())))),
        source=StringType(),
        share_count=StringType(),
        truncated=BooleanType(),
        delete=_struct(status=_struct(id=LongType(), user_id=LongType())),
        limit=_struct(track=LongType()),
    ),
)

# JSON options that keep timestamps at full precision and independent of the session time zone.
TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _convert(column: Column, from_type: DataType, to_type: DataType) -> Column:
    if isinstance(from_type, TimestampType) and isinstance(to_type, StringType):
        return F.get_json_object(
            F.to_json(F.array(column), TIMESTAMP_FORMAT_OPTIONS), "$[0]"
        )
    if isinstance(to_type, TimestampType):
        # A cast would interpret a timestamp without an offset in the session time zone.
        return times.from_seconds_or_iso(column.cast("string"))
    if isinstance(to_type, StructType) and not isinstance(from_type, NullType):
        # A cast would match struct fields by position; a variant matches them by name.
        variant = (
            F.to_variant_object(column)
            if isinstance(from_type, StructType)
            else F.try_parse_json(column.cast("string"))
        )
        return F.try_variant_get(variant, "$", _ddl(to_type))
    return column.try_cast(to_type)


def _ddl(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_ddl(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        return (
            "STRUCT<"
            + ", ".join(
                f"{quoted(field.name)}: {_ddl(field.dataType)}" for field in data_type
            )
            + ">"
        )
    return data_type.simpleString()


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``df`` to the types in ``schema``, filling missing fields with null and preserving extra fields."""
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    conversions = {}
    for field in schema:
        from_type = column_types.get(field.name)
        if from_type is None:
            conversions[field.name] = F.lit(None).cast(field.dataType)
        elif (
            from_type.simpleString()
            != (to_type := merge_types(field.dataType, from_type)).simpleString()
        ):
            conversions[field.name] = _convert(F.col(field.name), from_type, to_type)
    return df.withColumns(conversions) if conversions else df
