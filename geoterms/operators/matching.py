"""Word matching in posts, for a single search word, a table of terms or the full vocabulary.

Filter posts by location and time first, since Catalyst does not push filters down past the text normalisation.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import patterns, text
from geoterms.operators.joins import lookup_join

EXACT = "exact"
SUBSTRING = "substring"
REGEX = "regex"


@cache
def _normalized_columns(clean_tags: Callable[[Column], Column]) -> dict[str, Column]:
    return {
        "normalized_text": text.normalize_text(F.col("text")),
        "tags": F.transform(clean_tags(text.stored_hashtags()), text.normalize_text),
    }


def _with_normalized(
    posts: DataFrame, clean_tags: Callable[[Column], Column]
) -> DataFrame:
    return posts.withColumns(_normalized_columns(clean_tags)).withColumn(
        "tokens", text.tokenize(F.col("normalized_text"))
    )


def with_tokens(posts: DataFrame) -> DataFrame:
    """Add ``normalized_text``, its ``tokens``, and the normalised hashtags as ``tags``. Null hashtags become ``""``."""
    return _with_normalized(posts, text.nulls_as_empty)


def with_words(posts: DataFrame) -> DataFrame:
    """Add the :func:`with_tokens` columns and ``words`` (tokens followed by tags), dropping null and empty tags."""
    return _with_normalized(posts, text.non_empty).withColumn(
        "words", F.concat("tokens", "tags")
    )


def explode_words(
    tokenized_posts: DataFrame, *keep_cols: str, once_per_post: bool = False
) -> DataFrame:
    """Explode the output of :func:`with_words` into one row per ``word``, retaining ``keep_cols``."""
    words = F.array_distinct("words") if once_per_post else F.col("words")
    # With a plain explode, Catalyst would tokenise every text a second time just to filter out empty arrays.
    return tokenized_posts.select(
        *keep_cols, F.explode_outer(words).alias("word")
    ).filter(F.isnotnull("word"))


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """Return each post's text, tokens and hashtags exactly as used for matching, to help debug unexpected counts."""
    return with_tokens(posts).select("record_id", "normalized_text", "tokens", "tags")


def word_hit_counts(mode: str, word: Column) -> tuple[Column, Column]:
    """Return the text and hashtag hit counts for a normalised word. Requires the :func:`with_tokens` columns."""
    count_matches = text.count_containing if mode == SUBSTRING else text.count_equal
    # Most texts do not contain the word, and a substring check is much cheaper than scanning the tokens.
    text_hits = F.when(
        F.col("normalized_text").contains(word), count_matches(F.col("tokens"), word)
    ).otherwise(0)
    return text_hits.cast("long"), count_matches(F.col("tags"), word).cast("long")


def pattern_hit_counts(
    pattern: Column, count_matches: patterns.MatchCounter
) -> tuple[Column, Column]:
    """Return the text and hashtag hit counts for a valid regex, like :func:`word_hit_counts`.

    A null pattern matches nothing, and a negative count indicates a failure.
    """
    tag_hits = patterns.count_matching_elements(F.col("tags"), pattern, count_matches)
    return count_matches(F.col("normalized_text"), pattern).cast("long"), tag_hits.cast(
        "long"
    )


def hit_counts(spark: SparkSession, word: str, mode: str) -> tuple[Column, Column]:
    """Return the text and hashtag hit counts for a user-supplied word or regex, depending on ``mode``.

    An invalid pattern emits a warning and matches nothing.
    """
    if not isinstance(word, str):
        raise TypeError(f"word must be a string, not {word!r}")
    if mode != REGEX:
        return word_hit_counts(mode, F.lit(text.normalize_word(word)))
    pattern = text.normalize_search_pattern(word)
    checks = text.is_valid_pattern(pattern), patterns.is_safe_pattern(pattern)
    is_valid, is_safe = spark.range(1, numPartitions=1).select(*checks).first()
    if not is_valid:
        warnings.warn(
            f"{word!r} is not a valid regular expression and matches nothing",
            stacklevel=2,
        )
        pattern = F.lit(None).cast("string")
        is_safe = True
    count_matches = (
        patterns.count_harmless_matches
        if is_safe
        else patterns.make_bounded_match_counter(spark)
    )
    return pattern_hit_counts(pattern, count_matches)


def with_hits(
    posts: DataFrame,
    word: str,
    *,
    match_type: str = EXACT,
    regex: bool = False,
    include_hashtags: bool = True,
) -> DataFrame:
    """Add each post's ``text_hits``, ``tag_hits`` and their sum, ``hits``, for one word.

    By default a hit is a token or a whole hashtag equal to the word. With ``match_type="substring"`` it only has to
    contain the word; any other match type is treated as exact. ``regex`` overrides the match type: the word is treated
    as a Java regex, and hits are its matches in the full text plus the number of matching hashtags. If the pattern is
    too expensive to evaluate on a text or hashtag list, that count is 0 and the post is flagged ``unmatchable``, with
    the reason in ``failure``.
    """
    mode = REGEX if regex else SUBSTRING if match_type == SUBSTRING else EXACT
    text_hits, tag_hits = hit_counts(posts.sparkSession, word, mode)
    return (
        with_tokens(posts)
        .withColumns(
            {
                "text_hits": text_hits,
                "tag_hits": tag_hits if include_hashtags else F.lit(0).cast("long"),
            }
        )
        .withColumns(final_hit_columns())
    )


def final_hit_columns() -> dict[str, Column]:
    """Derive the :func:`with_hits` output columns from the raw ``text_hits`` and ``tag_hits`` counts."""
    counts = {name: F.greatest(name, F.lit(0)) for name in ("text_hits", "tag_hits")}
    hits = counts["text_hits"] + counts["tag_hits"]
    min_raw_count = F.least(*counts)
    return {
        **counts,
        "hits": hits,
        "unmatchable": min_raw_count < 0,
        "failure": patterns.failure_reason(min_raw_count),
    }


def filter_mentions(posts: DataFrame, word: str, **options) -> DataFrame:
    """Return the posts with at least one hit for the word, including the :func:`with_hits` columns."""
    return with_hits(posts, word, **options).filter(F.col("hits") > 0)


def normalize_terms(terms: DataFrame) -> DataFrame:
    """Return ``term_id`` and ``word``, normalising each watched term like post text without splitting or trimming."""
    return terms.select("term_id", text.normalize_text(F.col("term")).alias("word"))


def count_term_hits(posts: DataFrame, terms: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``term_id``, ``text_hits``, ``tag_hits`` and ``hits`` for each post and matching term.

    Each distinct word in a post is looked up once, so the cost does not grow with the number of terms.
    """

    def count_occurrences(array_col: str) -> Column:
        # Avoiding a lambda keeps this in whole-stage codegen, which evaluates it only for words that match a term.
        return (
            F.size(array_col) - F.size(F.array_remove(array_col, F.col("word")))
        ).cast("long")

    word_counts = (
        _with_normalized(posts, F.array_compact)
        .withColumn("word", F.explode(F.array_distinct(F.concat("tokens", "tags"))))
        .select(
            *keep_cols,
            "word",
            count_occurrences("tokens").alias("text_hits"),
            count_occurrences("tags").alias("tag_hits"),
        )
    )
    hits = (F.col("text_hits") + F.col("tag_hits")).alias("hits")
    return lookup_join(word_counts, normalize_terms(terms), "word").select(
        *keep_cols, "term_id", "text_hits", "tag_hits", hits
    )


def count_words(tokenized_posts: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``text_hits``, ``tag_hits``, ``occurrences`` and ``mentions`` per group and word.

    Expects the output of :func:`with_words`. Each post's words are concatenated with its distinct words, and an
    element's position determines which count it contributes to. This computes posts per word in the same partial
    aggregate as occurrences, avoiding a shuffle by post.
    """
    position = F.col("_position")
    token_count = F.col("_tokens")
    word_count = F.col("_words")
    return (
        tokenized_posts.select(
            *group_cols,
            "words",
            F.size("tokens").alias("_tokens"),
            F.size("words").alias("_words"),
        )
        .select(
            "*",
            F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
                "_position", "word"
            ),
        )
        .groupBy(*group_cols, "word")
        .agg(
            F.count_if(position < token_count).alias("text_hits"),
            F.count_if((position >= token_count) & (position < word_count)).alias(
                "tag_hits"
            ),
            F.count_if(position < word_count).alias("occurrences"),
            F.count_if(position >= word_count).alias("mentions"),
        )
    )
