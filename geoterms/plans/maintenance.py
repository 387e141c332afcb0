"""Maintenance reports for the posts table. Each job writes a new table, which the report then reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import points, times
from geoterms.jobs import history, maintenance
from geoterms.operators import inspection
from geoterms.operators.circles import join_areas
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.plans import sql
from geoterms.plans.settings import NEW_YEARS_EVE
from geoterms.session import materialize, scratch_path
from geoterms.sources import post_table
from geoterms.sources.dataset import load, table_path
from geoterms.sources.post_table import scan_posts


def _run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    output_path = scratch_path(spark, "posts")
    maintenance.backfill_table(spark, table_path(data_dir, "posts"), output_path)
    return scan_posts(spark, output_path)


def backfill_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing timestamps and locations, and return all posts in the resulting table."""
    updated = F.col("backfilled").alias("updated")
    backfilled_posts = _run_backfill(spark, data_dir)
    return backfilled_posts.select(
        "record_id", "id", "text", "timestamp", *points.lon_lat_columns(), updated
    )


BACKFILLED = f"""(
    SELECT *, coalesce(ts, {sql.MILLIS}, {sql.CREATED_AT}) AS new_ts,
        {sql.stored_location_or(f"coalesce({sql.COORDINATES}, {sql.GEO})")} AS new_point,
        ts IS NULL AND new_ts IS NOT NULL AS gains_time, location IS NULL AND new_point IS NOT NULL AS gains_place
    FROM {sql.POSTS})"""

BACKFILL_POSTS_SQL = f"""
SELECT record_id, id, text, new_ts AS "timestamp", new_point[1] AS lon, new_point[2] AS lat,
    gains_time OR gains_place AS updated
FROM {BACKFILLED}"""


def backfill_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table in place, once before an append and twice after it, and report which run updated each post."""
    posts = load(spark, data_dir, "posts")
    output_path = scratch_path(spark, "posts")
    is_initial_load = F.col("loaded_at") < F.timestamp_seconds(
        F.lit(NEW_YEARS_EVE["start"])
    )

    def run_backfill_pass(run_number: int) -> DataFrame:
        maintenance.backfill_table(spark, output_path, output_path)
        stored_posts = scan_posts(spark, output_path)
        backfilled_posts = stored_posts.filter(
            "backfilled" if "backfilled" in stored_posts.columns else "false"
        )
        return materialize(
            backfilled_posts.select("record_id", F.lit(run_number).alias("run"))
        )

    post_table.rewrite_posts(posts.filter(is_initial_load), output_path)
    runs = run_backfill_pass(1)
    post_table.append_stored_posts(
        posts.filter(~is_initial_load), output_path, name="later"
    )
    runs = runs.union(run_backfill_pass(2)).union(run_backfill_pass(3))
    first_runs = runs.groupBy("record_id").agg(F.min("run").alias("repaired_in"))
    final_posts = scan_posts(spark, output_path).select(
        "record_id", "timestamp", *points.lon_lat_columns()
    )
    return final_posts.join(first_runs, "record_id", "left")


BACKFILL_IN_PLACE_SQL = f"""
SELECT record_id, new_ts AS "timestamp", new_point[1] AS lon, new_point[2] AS lat,
    CASE WHEN gains_time OR gains_place THEN if(epoch(loaded_at) < {NEW_YEARS_EVE["start"]}, 1, 2) END AS repaired_in
FROM {BACKFILLED}"""


def rewrite_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table with nulls backfilled, and return the stored timestamps with the unchanged raw fields."""
    return _run_backfill(spark, data_dir).select(
        "record_id", "loaded_at", "timestamp", "timestamp_ms", "created_at"
    )


REWRITE_POSTS_SQL = f"""
SELECT record_id, {sql.utc("loaded_at")} AS loaded_at, new_ts AS "timestamp", timestamp_ms, created_at
FROM {BACKFILLED}"""


def apply_post_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply timestamp and location updates, and return all posts in the updated table."""
    output_path = scratch_path(spark, "posts")
    maintenance.update_table(
        spark,
        table_path(data_dir, "posts"),
        load(spark, data_dir, "post_updates"),
        output_path,
    )
    return scan_posts(spark, output_path).select(
        "record_id", "timestamp", *points.lon_lat_columns(), "update_count"
    )


APPLY_POST_UPDATES_SQL = f"""
WITH settled AS (
    SELECT record_id, count(DISTINCT update_id) AS updates,
        last("timestamp" ORDER BY issued_at, update_id) FILTER ("timestamp" IS NOT NULL) AS new_ts,
        last(location.coordinates ORDER BY issued_at, update_id) FILTER ({sql.LOCATION} IS NOT NULL) AS new_point
    FROM post_updates GROUP BY record_id)
SELECT record_id, {sql.utc('coalesce(new_ts, posts."timestamp")')} AS "timestamp",
    coalesce(new_point, location.coordinates)[1] AS lon, coalesce(new_point, location.coordinates)[2] AS lat,
    coalesce(updates, 0) AS update_count
FROM posts LEFT JOIN settled USING (record_id)"""


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw posts into the stored posts by post id, and return all posts in the merged table."""
    output_path = scratch_path(spark, "posts")
    maintenance.upsert_table(
        spark,
        table_path(data_dir, "posts"),
        load(spark, data_dir, "raw_posts"),
        output_path,
    )
    return scan_posts(spark, output_path).select(
        "id", "action", "text", "timestamp", *points.lon_lat_columns()
    )


UPSERT_POSTS_SQL = f"""
SELECT id, CASE WHEN id IN (SELECT id FROM posts) THEN 'updated' ELSE 'inserted' END AS action, text, ts AS "timestamp",
    lon, lat
FROM {sql.DELIVERY} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1
UNION ALL
SELECT id, 'kept', text, ts, location.coordinates[1], location.coordinates[2]
FROM {sql.POSTS} ANTI JOIN raw_posts USING (id) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1"""


def drop_reloaded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by id, and return the first-loaded row of each with its number of copies."""
    output_path = scratch_path(spark, "posts")
    maintenance.drop_reloaded_rows(spark, table_path(data_dir, "posts"), output_path)
    return scan_posts(spark, output_path).select(
        "record_id", "id", "loaded_at", "copies"
    )


DROP_RELOADED_POSTS_SQL = f"""
SELECT record_id, id, {sql.utc("loaded_at")} AS loaded_at,
    CASE WHEN id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY id) END AS copies
FROM posts QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY posts.loaded_at, record_id) = 1"""


def repair_swapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair locations stored in (lat, lon) order, and return the repaired rows."""
    return maintenance.repair_swapped_locations(
        spark, table_path(data_dir, "posts"), scratch_path(spark, "posts")
    )


REPAIR_SWAPPED_LOCATIONS_SQL = """
SELECT record_id, b AS lon, a AS lat, abs(b) <= 90 AS was_searchable
FROM (SELECT *, geo.coordinates[1] AS a, geo.coordinates[2] AS b FROM posts)
WHERE abs(a) <= 90 AND abs(b) <= 180 AND a <> b AND location.coordinates[1] = a AND location.coordinates[2] = b"""


def repair_and_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all maintenance steps as one job, and compare each watched area's daily post counts before and after."""
    source_path = table_path(data_dir, "posts")
    output_path = scratch_path(spark, "posts")
    maintenance.run_table_maintenance(
        spark, source_path, load(spark, data_dir, "post_updates"), output_path
    )
    posts_before, posts_after = (
        filter_dated_posts(located(scan_posts(spark, path))).select(
            "lon", "lat", "day", F.lit(path == output_path).alias("cleaned")
        )
        for path in (source_path, output_path)
    )
    return (
        join_areas(
            posts_before.union(posts_after), load(spark, data_dir, "watch_areas")
        )
        .groupBy("area_id", times.day_label())
        .agg(
            F.count_if(~F.col("cleaned")).alias("posts_before"),
            F.count_if("cleaned").alias("posts_after"),
        )
    )


REPAIR_AND_RECOUNT_SQL = f"""
WITH kept AS (
    SELECT *, location.coordinates[1:2] = geo.coordinates[1:2] AND {sql.GEO} IS NOT NULL AS swapped FROM {BACKFILLED}
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY loaded_at, record_id) = 1
), settled AS (
    SELECT record_id, last("timestamp" ORDER BY issued_at, update_id) FILTER ("timestamp" IS NOT NULL) AS set_ts,
        last(location.coordinates ORDER BY issued_at, update_id) FILTER ({sql.LOCATION} IS NOT NULL) AS set_point
    FROM post_updates GROUP BY record_id
), states AS (
    SELECT ts, point, false AS cleaned FROM {sql.POSTS}
    UNION ALL
    SELECT coalesce({sql.utc("set_ts")}, new_ts),
        coalesce(set_point, if(swapped, {sql.GEO}, {sql.place("new_point")})), true
    FROM kept LEFT JOIN settled USING (record_id))
SELECT area_id, {sql.day("ts")} AS day, count(*) FILTER (NOT cleaned) AS posts_before,
    count(*) FILTER (cleaned) AS posts_after
FROM states JOIN watch_areas ON point IS NOT NULL AND {sql.distance("lon", "lat", "point[1]", "point[2]")} <= radius_m
WHERE ts IS NOT NULL GROUP BY ALL"""


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of post timestamps and locations from loads, updates and deletes."""
    inputs = (
        load(spark, data_dir, name)
        for name in ("posts", "post_updates", "post_deletes")
    )
    return history.build_history(*inputs, scratch_path(spark, "history"))


POST_HISTORY_SQL = f"""
WITH lives AS (SELECT *, (SELECT min(issued_at) FROM post_deletes notice WHERE notice.id = posts.id) AS gone FROM posts
), instants AS (
    SELECT record_id, loaded_at AS instant FROM posts
    UNION SELECT record_id, issued_at FROM post_updates JOIN posts USING (record_id) WHERE issued_at > loaded_at
), settled AS (
    SELECT i.record_id, instant,
        last("timestamp" ORDER BY issued_at, update_id) FILTER ("timestamp" IS NOT NULL) AS new_ts,
        last(location.coordinates ORDER BY issued_at, update_id) FILTER ({sql.LOCATION} IS NOT NULL) AS new_point
    FROM instants i LEFT JOIN post_updates u ON u.record_id = i.record_id AND issued_at <= instant GROUP BY ALL
), changes AS (
    SELECT record_id, instant, gone, coalesce(new_ts, "timestamp") AS ts,
        coalesce(new_point, location.coordinates)[1] AS lon, coalesce(new_point, location.coordinates)[2] AS lat
    FROM settled JOIN lives USING (record_id) WHERE gone IS NULL OR instant < gone
    QUALIFY (ts, lon, lat) IS DISTINCT FROM lag((ts, lon, lat)) OVER (PARTITION BY record_id ORDER BY instant))
SELECT record_id, {sql.utc("instant")} AS valid_from,
    {sql.utc("coalesce(lead(instant) OVER (PARTITION BY record_id ORDER BY instant), gone)")} AS valid_to,
    {sql.utc("ts")} AS "timestamp", lon, lat
FROM changes"""


def _build_clustered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    output_path = scratch_path(spark, "posts")
    maintenance.organise_table(spark, table_path(data_dir, "posts"), output_path)
    return scan_posts(spark, output_path)


def layout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition and cluster the table, and return statistics for each day partition."""
    return inspection.build_day_report(_build_clustered_posts(spark, data_dir))


# All day report columns except ``file_count``, which depends on the Spark cluster.
DAY_CONTENTS_SQL = f"""
SELECT coalesce(day, 'unknown') AS day, count(*) AS post_count, min(ts) AS first_timestamp, max(ts) AS last_timestamp,
    count(lon) AS located, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM {sql.POSTS} GROUP BY 1"""


def layout_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition and cluster the table, and return statistics for each non-empty 0.1-degree grid cell."""
    return inspection.build_cell_report(_build_clustered_posts(spark, data_dir))


LAYOUT_BY_CELL_SQL = f"""
SELECT CAST(floor(lon * 10) AS INTEGER) AS cell_x, CAST(floor(lat * 10) AS INTEGER) AS cell_y, count(*) AS post_count,
    count(DISTINCT day) AS day_count, min(ts) AS first_timestamp, max(ts) AS last_timestamp
FROM {sql.POSTS} WHERE lon IS NOT NULL GROUP BY ALL"""
