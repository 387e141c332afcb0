"""Reports on posts and word frequencies within a circular region and time interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.jobs import export
from geoterms.operators import bundles, counting
from geoterms.operators.selection import in_region
from geoterms.plans import sql
from geoterms.plans.settings import (
    ALL_TIME,
    DOWNTOWN,
    EVENT_PATTERN,
    EVENT_WORD,
    FLOOD_WEEK,
    HOME,
    LOCAL_WORD,
    NEW_YEARS_EVE,
    SQUARE,
    TOWN,
)
from geoterms.session import scratch_path
from geoterms.sources.dataset import load


def region_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in town on New Year's Eve."""
    return counting.region_count(
        load(spark, data_dir, "posts"), **TOWN, **NEW_YEARS_EVE
    )


REGION_COUNT_SQL = (
    f"SELECT count(*) AS post_count FROM {sql.filter_posts(TOWN, NEW_YEARS_EVE)}"
)


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-word occurrences of "boulder" in town, with and without hashtags."""
    return counting.word_frequency(
        load(spark, data_dir, "posts"), LOCAL_WORD, **TOWN, **ALL_TIME
    )


def _town_totals_sql(text_count_sql: str, tag_count_sql: str) -> str:
    return f"""
SELECT {sql.total(f"{text_count_sql} + {tag_count_sql}")} AS occurrences, {sql.total(text_count_sql)} AS without_hashtags
FROM {sql.filter_posts(TOWN, ALL_TIME)}"""


WORD_FREQUENCY_SQL = _town_totals_sql(
    *(sql.count(column, f"x = '{LOCAL_WORD}'") for column in ("tokens", "tags"))
)


def word_frequency_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and hashtags in town that contain the substring "flood"."""
    posts = load(spark, data_dir, "posts")
    return counting.word_frequency(
        posts, EVENT_WORD, **TOWN, **ALL_TIME, match_type="substring"
    )


WORD_FREQUENCY_SUBSTRING_SQL = _town_totals_sql(
    *(
        sql.count(column, f"contains(x, '{EVENT_WORD}')")
        for column in ("tokens", "tags")
    )
)


def word_frequency_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regex matches for flood terms and gauge readings in town."""
    return counting.word_frequency(
        load(spark, data_dir, "posts"), EVENT_PATTERN, **TOWN, **ALL_TIME, regex=True
    )


WORD_FREQUENCY_REGEX_SQL = _town_totals_sql(
    f"coalesce(len(regexp_extract_all(norm, '(?i){EVENT_PATTERN}')), 0)",
    sql.count("tags", f"regexp_matches(x, '(?i){EVENT_PATTERN}')"),
)


def word_frequency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily occurrences of "flood" downtown, in ascending date order."""
    return counting.word_frequency_by_day(
        load(spark, data_dir, "posts"), EVENT_WORD, **DOWNTOWN, **ALL_TIME
    )


WORD_FREQUENCY_BY_DAY_SQL = f"""
SELECT day, {sql.total(sql.hits(EVENT_WORD))} AS occurrences
FROM {sql.filter_posts(DOWNTOWN, ALL_TIME)} GROUP BY day ORDER BY day"""


def word_frequency_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and occurrences of "flood" in town by hour, week and month."""
    return counting.compute_totals_by_period(
        in_region(load(spark, data_dir, "posts"), **TOWN, **ALL_TIME), EVENT_WORD
    )


WORD_FREQUENCY_BY_PERIOD_SQL = f"""
SELECT grain, date_trunc(grain, ts) AS period_start, count(*) AS post_count,
    {sql.total(sql.hits(EVENT_WORD))} AS occurrences
FROM (SELECT *, unnest(['hour', 'week', 'month']) AS grain FROM {sql.filter_posts(TOWN, ALL_TIME)}) GROUP BY ALL"""


def word_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of "flood" occurrences on global grids of 1, 0.1 and 0.01 degrees."""
    return counting.build_heatmap(load(spark, data_dir, "posts"), EVENT_WORD)


WORD_HEATMAP_SQL = f"""
SELECT n AS cells_per_degree, CAST(floor(lon * n) AS INTEGER) AS cell_x, CAST(floor(lat * n) AS INTEGER) AS cell_y,
    count(*) AS post_count, {sql.total(sql.hits(EVENT_WORD))} AS occurrences
FROM (SELECT *, unnest([1, 10, 100]) AS n FROM {sql.POSTS} WHERE lon IS NOT NULL) GROUP BY ALL"""


def posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all posts from the town square into one row per day."""
    return bundles.group_posts_by_day(
        in_region(load(spark, data_dir, "posts"), **SQUARE, **ALL_TIME)
    )


POSTS_BY_DAY_SQL = f"""
SELECT day, count(*) AS post_count,
    list(struct_pack(record_id, text, hashtags := {sql.HASHTAGS}) ORDER BY record_id) AS docs
FROM {sql.filter_posts(SQUARE, ALL_TIME)} GROUP BY day"""


def post_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's posts in town into pages of about 100 posts."""
    return bundles.paginate_posts_by_day(
        in_region(load(spark, data_dir, "posts"), **TOWN, **ALL_TIME), page_size=100
    )


def export_region_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the town's posts from the flood week as JSON Lines and read the export back."""
    export_dir = scratch_path(spark, "export")
    export.export_region(
        load(spark, data_dir, "posts"), export_dir, **TOWN, **FLOOD_WEEK
    )
    return export.read_export(spark, export_dir)


EXPORT_REGION_POSTS_SQL = f"""
SELECT record_id, ts AS "timestamp", day, {sql.distance(*HOME.values(), "lon", "lat")} AS distance_m, text,
    {sql.HASHTAGS} AS hashtags
FROM {sql.filter_posts(TOWN, FLOOD_WEEK)}"""
