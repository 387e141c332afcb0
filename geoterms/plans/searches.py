"""Reports that run all saved searches as a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.jobs.searches import run_searches
from geoterms.operators import searches
from geoterms.plans import sql
from geoterms.session import scratch_path
from geoterms.sources.dataset import load

_STATUS = """CASE WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'bad_centre' WHEN radius_m < 0 THEN 'bad_radius'
    WHEN start_s > end_s THEN 'empty_interval' ELSE 'ok' END"""

_REQUESTS = f"""(
    SELECT *, {_STATUS} AS status, {sql.normalized("word")} AS needle,
        CASE WHEN regex AND try(regexp_matches('', word)) IS NOT NULL THEN '(?i)' || word END AS pattern
    FROM searches)"""

# One row for each valid search and each post within its radius and time range, with the post's hit count.
SEARCH_POST_HITS = f"""(
    SELECT search_id, record_id, day,
        CASE WHEN regex THEN coalesce(len(regexp_extract_all(norm, pattern)), 0)
             WHEN match_type = 'substring' THEN {sql.count("tokens", "contains(x, needle)")}
             ELSE {sql.count("tokens", "x = needle")} END
        + CASE WHEN NOT include_hashtags THEN 0 WHEN regex THEN {sql.count("tags", "regexp_matches(x, pattern)")}
               WHEN match_type = 'substring' THEN {sql.count("tags", "contains(x, needle)")}
               ELSE {sql.count("tags", "x = needle")} END AS hits
    FROM {_REQUESTS} s JOIN {sql.POSTS} p
        ON status = 'ok' AND p.lon IS NOT NULL AND epoch_us(ts) BETWEEN start_s * 1000000 AND end_s * 1000000
        AND {sql.distance("s.lon", "s.lat", "p.lon", "p.lat")} <= radius_m)"""


def _run_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = load(spark, data_dir, "posts")
    saved_searches = load(spark, data_dir, "searches")
    return run_searches(posts, saved_searches, scratch_path(spark, "search-problems"))


def search_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's word count. Invalid searches count as 0 and are written to an error table."""
    return searches.totals_from_daily_counts(
        _run_search_batch(spark, data_dir), load(spark, data_dir, "searches")
    )


SEARCH_BATCH_TOTALS_SQL = f"""
SELECT search_id, {sql.total("hits")} AS occurrences, count(*) FILTER (hits > 0) AS matching_posts
FROM searches LEFT JOIN {SEARCH_POST_HITS} USING (search_id) GROUP BY search_id"""


def search_batch_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's daily word counts. Invalid searches are written to an error table."""
    return searches.series_from_daily_counts(_run_search_batch(spark, data_dir))


SEARCH_BATCH_BY_DAY_SQL = f"SELECT search_id, day, {sql.total('hits')} AS occurrences FROM {SEARCH_POST_HITS} GROUP BY ALL"


def search_batch_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's validation status and the number of posts within its radius and time range."""
    return searches.count_search_region_posts(
        load(spark, data_dir, "posts"), load(spark, data_dir, "searches")
    )


SEARCH_BATCH_REGION_COUNTS_SQL = f"""
SELECT search_id, status, count(record_id) AS post_count
FROM {_REQUESTS} LEFT JOIN {SEARCH_POST_HITS} USING (search_id) GROUP BY ALL"""


def empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why saved searches have no results: invalid parameters, no posts in the region, or no word matches."""
    return searches.explain_empty_searches(
        load(spark, data_dir, "posts"), load(spark, data_dir, "searches")
    )


EMPTY_SEARCHES_SQL = f"""
SELECT search_id,
    CASE WHEN status <> 'ok' THEN status WHEN regex AND pattern IS NULL THEN 'bad_pattern'
         WHEN count(record_id) = 0 THEN 'no_posts' ELSE 'no_hits' END AS reason,
    count(record_id) AS post_count
FROM {_REQUESTS} LEFT JOIN {SEARCH_POST_HITS} USING (search_id)
GROUP BY search_id, status, regex, pattern HAVING {sql.total("hits")} = 0"""
