"""Per-post output of each text matching step, for debugging aggregate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.operators import matching
from geoterms.operators.matching import EXACT, REGEX, SUBSTRING
from geoterms.operators.selection import select_text_and_hashtags
from geoterms.plans import sql
from geoterms.plans.settings import EVENT_WORD, WEATHER_PATTERN
from geoterms.sources.dataset import load


def project_text_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw text and hashtags."""
    return select_text_and_hashtags(load(spark, data_dir, "posts"), "record_id")


PROJECT_TEXT_HASHTAGS_SQL = (
    f"SELECT record_id, text, {sql.HASHTAGS} AS hashtags FROM posts"
)


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's hashtags as a flat array, without reading the text column."""
    return project_text_hashtags(spark, data_dir).drop("text")


EXTRACT_HASHTAGS_SQL = f"SELECT record_id, {sql.HASHTAGS} AS hashtags FROM posts"


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's normalised text, tokens and hashtags."""
    return matching.tokenize_posts(load(spark, data_dir, "posts"))


TOKENIZE_POSTS_SQL = (
    f"SELECT record_id, norm AS normalized_text, tokens, tags FROM {sql.POSTS}"
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text after NFKC normalisation and lowercasing."""
    return tokenize_posts(spark, data_dir).select("record_id", "normalized_text")


NORMALIZE_TEXT_SQL = f"SELECT record_id, norm AS normalized_text FROM {sql.POSTS}"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens."""
    return tokenize_posts(spark, data_dir).select("record_id", "tokens")


TOKENIZE_SQL = f"SELECT record_id, tokens FROM {sql.POSTS}"


def _count_hits(spark: SparkSession, data_dir: str, *modes: str) -> DataFrame:
    posts = load(spark, data_dir, "posts")
    hit_columns = []
    for mode in modes:
        text_hits, tag_hits = matching.hit_counts(
            spark, WEATHER_PATTERN if mode == REGEX else EVENT_WORD, mode
        )
        hit_columns += [text_hits.alias(f"text_{mode}"), tag_hits.alias(f"tag_{mode}")]
    return matching.with_tokens(posts).select("record_id", *hit_columns)


def post_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's flood-related hits in all three match modes, separately for text and hashtags."""
    return _count_hits(spark, data_dir, EXACT, SUBSTRING, REGEX)


POST_HITS_SQL = f"""
SELECT record_id,
    {sql.count("tokens", f"x = '{EVENT_WORD}'")} AS text_exact,
    {sql.count("tags", f"x = '{EVENT_WORD}'")} AS tag_exact,
    {sql.count("tokens", f"contains(x, '{EVENT_WORD}')")} AS text_substring,
    {sql.count("tags", f"contains(x, '{EVENT_WORD}')")} AS tag_substring,
    coalesce(len(regexp_extract_all(norm, '{WEATHER_PATTERN}')), 0) AS text_regex,
    {sql.count("tags", f"regexp_matches(x, '{WEATHER_PATTERN}')")} AS tag_regex
FROM {sql.POSTS}"""


def text_hits_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's tokens that equal "flood"."""
    return _count_hits(spark, data_dir, EXACT).select("record_id", "text_exact")


def hashtag_hits_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's hashtags that equal "flood"."""
    return _count_hits(spark, data_dir, EXACT).select("record_id", "tag_exact")


def text_hits_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's tokens that contain "flood"."""
    return _count_hits(spark, data_dir, SUBSTRING).select("record_id", "text_substring")


def hashtag_hits_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's hashtags that contain "flood"."""
    return _count_hits(spark, data_dir, SUBSTRING).select("record_id", "tag_substring")


def text_hits_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches of the weather regex in each post's full text."""
    return _count_hits(spark, data_dir, REGEX).select("record_id", "text_regex")


def hashtag_hits_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's hashtags that contain a match of the weather regex."""
    return _count_hits(spark, data_dir, REGEX).select("record_id", "tag_regex")


TEXT_HITS_EXACT_SQL = f"SELECT record_id, text_exact FROM ({POST_HITS_SQL})"
HASHTAG_HITS_EXACT_SQL = f"SELECT record_id, tag_exact FROM ({POST_HITS_SQL})"
TEXT_HITS_SUBSTRING_SQL = f"SELECT record_id, text_substring FROM ({POST_HITS_SQL})"
HASHTAG_HITS_SUBSTRING_SQL = f"SELECT record_id, tag_substring FROM ({POST_HITS_SQL})"
TEXT_HITS_REGEX_SQL = f"SELECT record_id, text_regex FROM ({POST_HITS_SQL})"
HASHTAG_HITS_REGEX_SQL = f"SELECT record_id, tag_regex FROM ({POST_HITS_SQL})"
