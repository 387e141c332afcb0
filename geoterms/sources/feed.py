"""JSON Lines feed files. They are read as text first, so that the JSON parser cannot drop any lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from geoterms.session import session_settings
from geoterms.sources.files import Storage
from geoterms.sources.post_table import TABLE_COLUMNS, rename_reserved_columns
from geoterms.sources.records import SOURCE_FILE_COLUMN
from geoterms.sources.schemas import FEED_CORE, merge_types

# Holds the raw line when a field's name or type does not match the schema, so that its value is not lost.
CORRUPT_RECORD_COLUMN = "misfit_line"
FILE_COLUMN = SOURCE_FILE_COLUMN
# Input fields with these names are stored as ``input_<name>``.
RESERVED_NAMES = ("user_id", FILE_COLUMN, *TABLE_COLUMNS)
# Objects with one of these fields are feed control messages, not posts.
NOTICE_FIELDS = ("delete", "limit")

_CORRUPT_RECORD_FIELD = StructField(CORRUPT_RECORD_COLUMN, StringType())
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
# Matches the end of a JSON key whose value is not null.
_NON_NULL_KEY_PATTERN = r'"(?<![^\\]\\")\s*+:(?!\s*+null)'

Source = str | Sequence[str]


def is_blank(line: Column) -> Column:
    return line.rlike(r"^[ \t]*\z")


def _parse_with_sentinels(
    line: Column, schema: StructType = StructType([_CORRUPT_RECORD_FIELD])
) -> Column:
    """Parse a line as the middle element of an ``items`` array, between two sentinels containing the line's hash.

    Spark's parsers ignore trailing content after the first value. Both sentinels end up in their expected positions
    only if the line is exactly one JSON value.
    """
    sentinel = F.concat(
        F.lit(f'{{"{CORRUPT_RECORD_COLUMN}":'),
        F.xxhash64(line).cast("string"),
        F.lit("}"),
    )
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        line,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        envelope,
        StructType([StructField("items", ArrayType(schema)), _CORRUPT_RECORD_FIELD]),
        _JSON_OPTIONS,
    )


def _has_intact_sentinels(line: Column, envelope: Column) -> Column:
    def sentinels_match(values: Column) -> Column:
        line_hash = F.xxhash64(line).cast("string")
        return (
            (F.size(values) == 3)
            & (F.get(values, 0) == line_hash)
            & (F.get(values, 2) == line_hash)
        )

    return line.rlike(r"^[ \t]*\{") & F.exists(
        F.array(envelope["items"][CORRUPT_RECORD_COLUMN]), sentinels_match
    ).eqNullSafe(True)


def is_json_object(line: Column) -> Column:
    """Check whether a line is exactly one well-formed JSON object."""
    return _has_intact_sentinels(line, _parse_with_sentinels(line))


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded file URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def feed_file_name(uri: Column) -> Column:
    """Return a file's base name, or the original file name for part files written by :func:`restore_feed_files`."""
    path = decode_path(uri)
    original_name = F.regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    return F.when(original_name != "", decode_path(original_name)).otherwise(
        F.substring_index(path, "/", -1)
    )


def select_lines_with_file_name(text_rows: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text source."""
    return text_rows.select(
        feed_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``file_name`` and ``line`` from a file, directory or glob, or a list of them."""
    if not source:
        raise ValueError("a path or glob of feed files is required")
    if isinstance(source, str) and not Storage(spark, source).matches_anything(source):
        raise FileNotFoundError(f"no feed files at {source}")
    return select_lines_with_file_name(
        spark.read.text(source, recursiveFileLookup=True)
    )


def list_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List ``file_path`` and ``file_name`` for all non-empty files under a directory, without opening them."""
    uri = F.col("_metadata.file_path")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(feed_dir)
    )
    return files.select(
        decode_path(uri).alias("file_path"), feed_file_name(uri).alias("file_name")
    )


def infer_schema(spark: SparkSession, source: Source) -> StructType:
    """Infer the nested schema across all files. Fields that are always null are inferred as strings."""
    options = {**_JSON_OPTIONS, "recursiveFileLookup": True}
    try:
        with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
            schema = spark.read.options(**options).json(source).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return StructType()
        raise
    return _deduplicate_fields_ignoring_case(
        StructType([field for field in schema if field.name != CORRUPT_RECORD_COLUMN])
    )


def _deduplicate_fields_ignoring_case(data_type: DataType) -> DataType:
    """Deduplicate fields that differ only in case, preferring lower case, since a table cannot store both."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_fields_ignoring_case(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    unique_fields = {
        field.name.lower(): field
        for field in sorted(data_type, key=lambda field: field.name)
    }.values()
    return StructType(
        [
            StructField(field.name, _deduplicate_fields_ignoring_case(field.dataType))
            for field in unique_fields
        ]
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a ``post`` struct column, which is null unless the line is a JSON object.

    Valid lines are validated and read in a single parse. Only lines that fail are reparsed, to distinguish type
    mismatches from malformed JSON. If a value has the wrong type, or is dropped because its key is not in the schema,
    the raw line is preserved in ``CORRUPT_RECORD_COLUMN``.
    """
    line = F.col("line")
    envelope = F.col("_sealed")
    post = F.col("post")
    post_schema = merge_types(
        merge_types(FEED_CORE, schema), StructType([_CORRUPT_RECORD_FIELD])
    )
    is_valid = (
        _has_intact_sentinels(line, envelope) & envelope[CORRUPT_RECORD_COLUMN].isNull()
    )
    post_expr = F.when(is_valid, envelope["items"][1]).when(
        is_json_object(line), F.from_json(line, post_schema, _JSON_OPTIONS)
    )
    # The explode makes the parse run once, by stopping Spark from inlining it into every later filter on ``post``.
    parsed = lines.withColumn(
        "_sealed", _parse_with_sentinels(line, post_schema)
    ).withColumn("post", F.explode(F.array(post_expr)))
    post_json = F.to_json(post, {"ignoreNullFields": "true"})
    has_dropped_values = F.regexp_count(
        line, F.lit(_NON_NULL_KEY_PATTERN)
    ) != F.regexp_count(post_json, F.lit(_NON_NULL_KEY_PATTERN))
    raw_line = F.when(has_dropped_values, line).otherwise(post[CORRUPT_RECORD_COLUMN])
    return parsed.select(
        *lines.columns,
        F.explode(F.array(post.withField(CORRUPT_RECORD_COLUMN, raw_line))).alias(
            "post"
        ),
    )


def raw_posts(parsed: DataFrame) -> DataFrame:
    """Convert the JSON objects from :func:`parse_lines` to raw posts, adding ``user_id`` and the source file name."""
    objects = parsed.filter(F.isnotnull("post")).select(
        "post.*", F.col("file_name").alias("_file")
    )
    posts = rename_reserved_columns(objects, RESERVED_NAMES).withColumnRenamed(
        "_file", FILE_COLUMN
    )
    user_id = F.col("user.id")
    if "input_user_id" in posts.columns:
        user_id = F.coalesce(
            user_id, F.col("input_user_id").cast("string").try_cast("long")
        )
    return posts.withColumn("user_id", user_id)


def notice(line: Column) -> Column:
    """Parse a notice into a struct with the deleted post's ``id``, if any. Return null for other JSON objects."""

    def parse_notice(fields: Column) -> Column:
        deleted_id = F.from_json(fields["delete"], "status STRUCT<id: BIGINT>")[
            "status"
        ]["id"]
        return F.when(
            F.coalesce(*map(fields.getField, NOTICE_FIELDS)).isNotNull(),
            F.struct(deleted_id.alias("id")),
        )

    # Only parse lines that may contain a notice key, either literally or with Unicode escapes.
    is_candidate = line.rlike(
        "|".join([*(f'"{name}"' for name in NOTICE_FIELDS), r"\\u00[67]"])
    )
    fields = F.from_json(
        line,
        StructType([StructField(name, StringType()) for name in NOTICE_FIELDS]),
        _JSON_OPTIONS,
    )
    return F.when(is_candidate, F.transform(F.array(fields), parse_notice)[0])


def read_json_posts(
    spark: SparkSession, source: Source, schema: StructType | None = None
) -> DataFrame:
    """Read one raw post per JSON object in the files, inferring the schema unless one is given."""
    lines = read_lines(spark, source)
    return raw_posts(
        parse_lines(lines, infer_schema(spark, source) if schema is None else schema)
    )


def restore_feed_files(archive: DataFrame, output_dir: str) -> None:
    """Write archived lines (``file_name``, ``line_id``, ``line``) back to text files in a new directory.

    Each file becomes a subdirectory of one or more part files, so that a large file is not written by a single task.
    """
    sorted_lines = archive.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "line_id"
    )
    sorted_lines.select("file_name", "line").write.partitionBy("file_name").text(
        output_dir
    )
