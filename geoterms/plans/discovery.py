"""Reports for discovering events, trends and related search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.operators import corroboration, hashtags, hotspots, vocabulary
from geoterms.operators.matching import filter_mentions
from geoterms.operators.selection import filter_dated_posts, in_region, located
from geoterms.plans import sql
from geoterms.plans.settings import ALL_TIME, EVENT_WORD, TOWN
from geoterms.sources.dataset import load

_EXPLODED_HASHTAGS = f"(SELECT * FROM (SELECT *, unnest(tags) AS hashtag FROM {sql.POSTS}) WHERE hashtag <> '')"
_HASHTAG_PAIRS = f"""
uses AS (SELECT DISTINCT record_id, hashtag FROM {_EXPLODED_HASHTAGS}),
pairs AS (
    SELECT x.hashtag AS a, y.hashtag AS b, count(*) AS together
    FROM uses x JOIN uses y ON x.record_id = y.record_id AND x.hashtag <> y.hashtag GROUP BY ALL)"""


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 words in town by day-over-day growth in mentions."""
    return vocabulary.rising_words(
        in_region(load(spark, data_dir, "posts"), **TOWN, **ALL_TIME)
    )


RISING_WORDS_SQL = f"""
WITH daily AS (
    SELECT day, word, count(DISTINCT record_id) AS mentions
    FROM (SELECT *, unnest(words) AS word FROM {sql.filter_posts(TOWN, ALL_TIME)}) GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(e.mentions, 0) AS previous, (d.mentions + 5) / (previous + 5) AS growth
    FROM daily d LEFT JOIN daily e ON e.word = d.word AND CAST(e.day AS DATE) + 1 = CAST(d.day AS DATE))
SELECT day, {sql.rank("day", "growth DESC, word")}, word, mentions, previous, growth
FROM compared WHERE mentions > previous QUALIFY rank <= 10"""


def top_hashtags_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 hashtags by distinct author count."""
    return vocabulary.top_hashtags_by_day(load(spark, data_dir, "posts"))


TOP_HASHTAGS_BY_DAY_SQL = f"""
SELECT day, {sql.rank("day", "authors DESC, occurrences DESC, hashtag")}, hashtag, authors, occurrences
FROM (
    SELECT day, hashtag, count(DISTINCT user_id) AS authors, count(*) AS occurrences
    FROM {_EXPLODED_HASHTAGS} WHERE ts IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-occurring hashtags so that a topic can be searched by all its tags."""
    return hashtags.hashtag_groups(load(spark, data_dir, "posts"))


HASHTAG_GROUPS_SQL = f"""
WITH RECURSIVE {_HASHTAG_PAIRS},
sizes AS (SELECT hashtag, count(*) AS post_count FROM uses GROUP BY hashtag),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.hashtag = a JOIN sizes y ON y.hashtag = b
    WHERE together >= 2 AND 10 * together >= x.post_count + y.post_count - together),
reach(hashtag, other) AS (SELECT hashtag, hashtag FROM sizes UNION SELECT hashtag, b FROM reach JOIN links ON other = a)
SELECT hashtag, post_count, min(other) AS group_tag, count(*) AS group_size
FROM reach JOIN sizes USING (hashtag) GROUP BY ALL"""


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hashtags related to "flood" using personalised PageRank on the co-occurrence graph."""
    return hashtags.rank_related_hashtags(load(spark, data_dir, "posts"), EVENT_WORD)


RELATED_HASHTAGS_SQL = f"""
WITH RECURSIVE {_HASHTAG_PAIRS},
moves AS (
    SELECT a, b, 0.85 * together / sum(together) OVER (PARTITION BY a) AS share FROM pairs
    UNION ALL SELECT DISTINCT a, '{EVENT_WORD}', 0.15 FROM pairs),
walk(step, hashtag, score) AS (
    SELECT 0, '{EVENT_WORD}', CAST(1 AS DOUBLE)
    UNION ALL
    SELECT step + 1, b, sum(score * share) FROM walk JOIN moves ON hashtag = a WHERE step < 20 GROUP BY step, b)
SELECT hashtag, score FROM walk WHERE step = 20"""


def word_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatiotemporal clusters of adjacent grid cells where "flood" is unusually frequent."""
    return hotspots.find_word_hotspots(load(spark, data_dir, "posts"), EVENT_WORD)


WORD_HOTSPOTS_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY day, cell_x, cell_y) AS n
    FROM (
        SELECT day, CAST(floor(if(lon = 180, -180, lon) * 100) AS INTEGER) AS cell_x,
            CAST(floor(lat * 100) AS INTEGER) AS cell_y, count(*) FILTER ({sql.hits(EVENT_WORD)} > 0) AS mentions
        FROM {sql.POSTS} WHERE ts IS NOT NULL AND lon IS NOT NULL
        GROUP BY 1, 2, 3 HAVING mentions >= 2 AND 4 * mentions >= count(*))),
touches AS (
    SELECT a.n AS a, b.n AS b FROM hot a, hot b
    WHERE abs(CAST(a.day AS DATE) - CAST(b.day AS DATE)) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 35999)
        AND abs(a.cell_y - b.cell_y) <= 1),
reach(n, other) AS (SELECT n, n FROM hot UNION SELECT n, b FROM reach JOIN touches ON other = a)
SELECT h.day, h.cell_x, h.cell_y, h.mentions, r.day AS root_day, r.cell_x AS root_x, r.cell_y AS root_y
FROM hot h JOIN (SELECT n, min(other) AS root FROM reach GROUP BY n) USING (n) JOIN hot r ON r.n = root"""


def corroborated_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mention of "flood", count the other authors who mentioned it within 1 km and 30 minutes."""
    posts = filter_dated_posts(located(load(spark, data_dir, "posts"))).filter(
        F.isnotnull("user_id")
    )
    return corroboration.count_corroborating_authors(filter_mentions(posts, EVENT_WORD))


CORROBORATED_MENTIONS_SQL = f"""
WITH mentions AS (
    SELECT record_id, user_id, ts, lon, lat FROM {sql.POSTS}
    WHERE ts IS NOT NULL AND lon IS NOT NULL AND user_id IS NOT NULL AND {sql.hits(EVENT_WORD)} > 0)
SELECT a.record_id, count(DISTINCT b.user_id) FILTER (b.user_id <> a.user_id) AS other_authors
FROM mentions a JOIN mentions b ON b.ts BETWEEN a.ts - INTERVAL 1800 SECOND AND a.ts + INTERVAL 1800 SECOND
WHERE {sql.distance("a.lon", "a.lat", "b.lon", "b.lat")} <= 1000 GROUP BY a.record_id"""
