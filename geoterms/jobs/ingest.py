"""Ingest feed files and parsed batches into a post table. Loads are append-only and do not deduplicate."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from geoterms.functions import times
from geoterms.jobs import withdrawals
from geoterms.operators.normalize import normalize_by_legacy_rules, normalize_posts
from geoterms.session import materialize
from geoterms.sources import feed
from geoterms.sources.files import escape_glob
from geoterms.sources.post_table import append_posts, post_table
from geoterms.sources.records import DELETE_NOTICES, LOADED_FILES, MALFORMED_LINES
from geoterms.sources.schemas import merge_types
from geoterms.sources.table import LOAD_COLUMN, Attachments, Table


def ingest_posts(
    spark: SparkSession,
    source: feed.Source,
    destination: str,
    *,
    schema: StructType | None = None,
    geo_order: str = "latlon",
    prefer: str = "coordinates",
    name: str | None = None,
    honour_deletes: bool = False,
) -> bool:
    """Normalise the posts in JSON-lines files (a path, folder or glob) and append them to the table at ``destination``.

    All input fields are kept. The schema is inferred unless provided; providing it saves a pass over the files.
    Malformed lines are stored with the table (see :func:`malformed_lines`). A load with a ``name`` is idempotent.
    With ``honour_deletes``, notices are not ingested as rows, and the posts they delete are permanently removed.
    """
    lines = feed.read_lines(spark, source)
    read_schema = feed.infer_schema(spark, source) if schema is None else schema
    options = {"geo_order": geo_order, "prefer": prefer}
    return load_lines(
        lines,
        destination,
        read_schema,
        name=name,
        honour_deletes=honour_deletes,
        **options,
    )


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    destination: str,
    *,
    schema: StructType | None = None,
    files_per_load: int = 10_000,
    max_loads: int | None = None,
    **options: str | bool,
) -> int:
    """Incrementally ingest a folder's new files, as in :func:`ingest_posts`, and return the number of files loaded.

    Each load commits its rows, malformed lines and file list atomically, so the job can be interrupted at any point
    and rerun. ``max_loads`` limits the loads per run, leaving the remaining files for the next run. Files must be
    fully written when they appear in the folder.
    """
    table = post_table(spark, destination)
    loaded_count = 0
    for _ in count() if max_loads is None else range(max_loads):
        pending_files = feed.list_feed_files(spark, folder)
        if table.has_attachment(LOADED_FILES):
            pending_files = pending_files.join(
                table.attachment(LOADED_FILES), "file_path", "left_anti"
            )
        files = materialize(pending_files.orderBy("file_path").limit(files_per_load))
        paths = [escape_glob(row.file_path) for row in files.collect()]
        if paths:
            read_schema = feed.infer_schema(spark, paths) if schema is None else schema
            load_lines(
                feed.read_lines(spark, paths),
                destination,
                read_schema,
                records={LOADED_FILES: files},
                **options,
            )
        loaded_count += len(paths)
        if len(paths) < files_per_load:
            break
    create_table_if_missing(spark, destination)
    return loaded_count


def create_table_if_missing(spark: SparkSession, destination: str) -> None:
    """Create an empty post table if none exists, so it can be read before the first file arrives."""
    if not post_table(spark, destination).exists():
        lines, files = (
            spark.createDataFrame([], f"file_name STRING, {name} STRING")
            for name in ("line", "file_path")
        )
        load_lines(lines, destination, StructType(), records={LOADED_FILES: files})


def load_lines(
    lines: DataFrame,
    destination: str,
    schema: StructType,
    *,
    name: str | None = None,
    records: Attachments | None = None,
    honour_deletes: bool = False,
    **location_options: str,
) -> bool:
    """Parse lines (``file_name``, ``line``) and write the posts, malformed lines and extra ``records`` as one load.

    The lines are read and parsed once, then materialised in the shared folder and reused for every output.
    """
    table = post_table(lines.sparkSession, destination)
    line = F.col("line")
    if table.has_load(name):
        return False
    parsed_df = feed.parse_lines(lines, _apply_stored_types(schema, table)).withColumns(
        {
            "line": F.when(F.isnull("post") & ~feed.is_blank(line), line),
            **(
                {"notice": F.when(F.isnotnull("post"), feed.notice(line))}
                if honour_deletes
                else {}
            ),
        }
    )
    parsed_df = materialize(parsed_df)
    records = {
        MALFORMED_LINES: parsed_df.filter(line.isNotNull()).select("file_name", "line"),
        **(records or {}),
    }
    with table.turn:
        if honour_deletes:
            records[DELETE_NOTICES] = parsed_df.select("file_name", "notice.id").filter(
                F.isnotnull("id")
            )
            parsed_df = parsed_df.filter(F.isnull("notice"))
            withdrawals.delete_withdrawn_posts(table, records[DELETE_NOTICES])
        posts = normalize_posts(feed.raw_posts(parsed_df), **location_options)
        return append_posts(posts, destination, name=name, attachments=records)


def _apply_stored_types(schema: StructType, table: Table) -> StructType:
    """Return ``schema`` with the table's stored types taking precedence for fields that already exist."""
    snapshot = table.current()
    stored_types = (
        {field.name.lower(): field.dataType for field in snapshot.schema}
        if snapshot
        else {}
    )

    def resolve_field(field: StructField) -> StructField:
        name = field.name.lower()
        stored_type = (
            stored_types.get(f"input_{name}")
            if name in feed.RESERVED_NAMES
            else stored_types.get(name)
        )
        return (
            field
            if stored_type is None
            else StructField(field.name, merge_types(stored_type, field.dataType))
        )

    return StructType([resolve_field(field) for field in schema])


def malformed_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the ``file_name`` and raw ``line`` of every ingested line that was neither blank nor a JSON object."""
    return post_table(spark, table_path).attachment(MALFORMED_LINES)


def build_file_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Count the stored rows, distinct ids and malformed lines for each file loaded by :func:`ingest_new_files`."""
    table = post_table(spark, table_path)
    null_id = F.lit(None).alias("id")
    entries = (
        table.read()
        .select(
            F.col(feed.FILE_COLUMN).alias("file_name"), "id", F.lit("row").alias("kind")
        )
        .unionByName(
            table.attachment(MALFORMED_LINES).select(
                "file_name", F.lit("malformed").alias("kind"), null_id
            )
        )
        .unionByName(
            table.attachment(LOADED_FILES).select(
                "file_name", F.lit("file").alias("kind"), null_id
            )
        )
    )
    kind = F.col("kind")
    return (
        entries.groupBy("file_name")
        .agg(
            F.count_if(kind == "row").alias("stored_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(kind == "malformed").alias("malformed_lines"),
            F.max(kind == "file").alias("finished"),
        )
        .filter(F.col("finished"))
        .drop("finished")
    )


def append_delivery(
    delivery: DataFrame,
    destination: str,
    *,
    name: str | None = None,
    legacy_rules: bool = False,
) -> bool:
    """Normalise and append a batch of parsed raw posts, excluding withdrawn ones. Existing rows are not modified."""
    posts = (
        normalize_by_legacy_rules(delivery)
        if legacy_rules
        else normalize_posts(delivery)
    )
    return append_posts(posts, destination, name=name)


def reconcile_last_load(spark: SparkSession, table_path: str) -> DataFrame:
    """Return row counts per UTC day: before the latest load, added by it, and after it."""
    table = post_table(spark, table_path)
    is_last_load = F.col(LOAD_COLUMN) == table.current().loads[-1]
    return (
        table.read(with_load=True)
        .groupBy("day")
        .agg(
            F.count_if(~is_last_load).alias("rows_before"),
            F.count_if(is_last_load).alias("rows_added"),
            F.count_if(is_last_load & F.isnotnull("lon")).alias("added_with_place"),
            F.count("*").alias("rows_after"),
        )
        .withColumn("day", times.day_label())
    )
