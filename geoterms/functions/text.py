"""Unicode normalisation, tokenization, hashtag extraction and word matching."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
IGNORE_CASE = "(?iu)"


def _call_java(class_name: str, method: str, text: Column, *args: Column) -> Column:
    return F.reflect(F.lit(class_name), F.lit(method), text, *args)


def _nfkc(text: Column) -> Column:
    return _call_java("com.ibm.icu.text.Normalizer", "compose", text, F.lit(True))


def normalize_text(text: Column) -> Column:
    """Apply Unicode NFKC, then locale-independent lowercasing. Accents and nulls are preserved.

    Spark has no normalisation function, so this calls its bundled Java libraries to avoid the overhead of a Python
    UDF. Catalyst treats such calls as non-deterministic: select the result as a column before using it in an
    aggregate or a join, and apply filters before it rather than after.
    """
    return F.when(
        text.isNotNull(),
        _call_java(
            "org.apache.commons.lang3.StringUtils", "toRootLowerCase", _nfkc(text)
        ),
    )


def normalize_word(word: str) -> str:
    """Normalise a search word as :func:`normalize_text` does. Uses the JVM because Python's rules differ slightly."""
    jvm = SparkSession.active()._jvm
    composed = jvm.com.ibm.icu.text.Normalizer.compose(word, True)
    return jvm.org.apache.commons.lang3.StringUtils.toRootLowerCase(composed)


def normalize_search_pattern(pattern: Column | str) -> Column:
    """A typed regular expression made ready for normalised text.

    It is not lower-cased, which would turn ``\\S`` into ``\\s``; a flag makes it ignore case instead.
    """
    if isinstance(pattern, str):
        return F.lit(
            IGNORE_CASE
            + SparkSession.active()._jvm.com.ibm.icu.text.Normalizer.compose(
                pattern, True
            )
        )
    return F.when(pattern.isNotNull(), F.concat(F.lit(IGNORE_CASE), _nfkc(pattern)))


def is_valid_pattern(pattern: Column) -> Column:
    """Check that a pattern compiles as a Java regular expression."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving order and duplicates. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def stored_hashtags() -> Column:
    """Return a post's raw hashtags, including null elements; an empty array if the field or any parent is null."""
    return F.coalesce(F.col("entities.hashtags.text"), F.array().cast("array<string>"))


def nulls_as_empty(strings: Column) -> Column:
    """Replace the null elements of an array with ``""``."""
    return F.transform(strings, lambda string: F.coalesce(string, F.lit("")))


def non_empty(strings: Column) -> Column:
    """Drop the null and empty elements of an array."""
    return F.filter(strings, lambda string: string != "")


def count_equal(strings: Column, word: Column) -> Column:
    """Count the array elements equal to ``word``."""
    return F.size(strings) - F.size(F.array_remove(strings, word))


def count_containing(strings: Column, word: Column) -> Column:
    """Count the array elements that contain ``word`` at least once."""
    return F.size(F.filter(strings, lambda string: string.contains(word)))
