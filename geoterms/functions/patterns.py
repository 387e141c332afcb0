"""Matching of user-supplied regular expressions with a bounded cost per text.

Java's regex engine backtracks, so ``(.*a){30}$`` can take years on a short post, and ``(.|\\s)*`` overflows the stack
on a long one. Spark's built-in functions would hang or crash the executor and cannot be interrupted, so they are only
used for patterns known to be safe. Other patterns run on the same Java engine, with the input wrapped to count
character reads. That count is independent of the machine and its load, so results are deterministic.
"""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from importlib import resources
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from geoterms.session import is_local, scratch_path
from geoterms.sources.files import Storage

EFFORT_CONFIG_KEY = "spark.geoterms.patternEffort"
DEFAULT_EFFORT = 8
# Negative match counts are failure codes.
FAILURE_CODES = {-1: "pattern_too_deep", -2: "pattern_too_slow"}

MatchCounter = Callable[[Column, Column], Column]

_UDF_NAME = "geoterms_count_matches"
# Added to the text length so that even an empty text has a read budget.
_GRACE_CHARS = 64
# Constructs that can make Java's matcher recurse once per repetition, or mask such recursion: repeated groups, counted
# quantifiers, flags and special groups, and all but the simplest escapes.
_RECURSION_RISK_PATTERN = r"\)[*+]|\{|\(\?(?!iu\)|:)|\\[^bdDsSwW.]"
_MAX_SHALLOW_PATTERN_LENGTH = 200
_MAX_CHOICES = 8

_install_lock = threading.Lock()
_registered_sessions: WeakSet[SparkSession] = WeakSet()
_jars_by_app_id: dict[str, str] = {}


def is_shallow_pattern(pattern: Column) -> Column:
    """Check that a pattern is short and repeats only single characters, which guarantees low stack usage."""
    return (F.length(pattern) <= _MAX_SHALLOW_PATTERN_LENGTH) & ~pattern.rlike(
        _RECURSION_RISK_PATTERN
    )


def is_safe_pattern(pattern: Column) -> Column:
    """Check that a pattern is shallow and at worst quadratic: at most one unbounded quantifier and a few branches."""
    quantifier_count, branch_count = (
        F.regexp_count(pattern, F.lit(char_class)) for char_class in ("[*+]", "[?|]")
    )
    return (
        is_shallow_pattern(pattern)
        & (quantifier_count <= 1)
        & (branch_count <= _MAX_CHOICES)
    )


def count_harmless_matches(text: Column, pattern: Column) -> Column:
    """Count non-overlapping matches in the full text, left to right; 0 if the text or the pattern is null."""
    return F.zeroifnull(F.regexp_count(text, pattern))


def make_bounded_match_counter(spark: SparkSession) -> MatchCounter:
    """Build a session-scoped equivalent of :func:`count_harmless_matches` that accepts any valid pattern.

    The counter may return one of the ``FAILURE_CODES``. A pattern of length m gets a budget of
    ``effort * (n + 64) * (n + m + 64)`` character reads on a text of length n. This is enough for long word lists and
    quadratic patterns such as ``.*rain.*`` to finish on any text. Each pattern is compiled once, even if rows alternate
    between many patterns.
    """
    effort = float(spark.conf.get(EFFORT_CONFIG_KEY, str(DEFAULT_EFFORT)))
    _install_matcher(spark)

    def count_matches(text: Column, pattern: Column) -> Column:
        padded_length = (F.length(text) + _GRACE_CHARS).cast("double")
        budget = F.least(
            effort * padded_length * (padded_length + F.length(pattern)), F.lit(2.0**62)
        ).cast("long")
        return F.when(text.isNull() | pattern.isNull(), 0).otherwise(
            F.call_function(_UDF_NAME, text, pattern, budget)
        )

    return count_matches


def count_matching_elements(
    strings: Column, pattern: Column, count_matches: MatchCounter
) -> Column:
    """Count the array elements with at least one match, or return a failure code if matching fails on any element."""

    def merge(acc: Column, count: Column) -> Column:
        return F.when(F.least(acc, count) < 0, F.least(acc, count)).otherwise(
            acc + (count > 0).cast("int")
        )

    return F.aggregate(
        F.transform(strings, lambda string: count_matches(string, pattern)),
        F.lit(0),
        merge,
    )


def failure_reason(count: Column) -> Column:
    """Map a failure code to its name; null if ``count`` is not a failure code."""
    return F.coalesce(
        *(F.when(count == code, name) for code, name in FAILURE_CODES.items())
    )


def _install_matcher(spark: SparkSession) -> None:
    with _install_lock:
        if spark in _registered_sessions:
            return
        app_id = spark.sparkContext.applicationId
        java_session = spark._jsparkSession
        _jars_by_app_id[app_id] = _jars_by_app_id.get(app_id) or _build_matcher_jar(
            spark
        )
        spark.sql(f'ADD JAR "{_jars_by_app_id[app_id]}"')
        # Register an instance: registering by class name requires a generic signature, which the compiled class lacks.
        matcher = (
            java_session.sharedState()
            .jarClassLoader()
            .loadClass("geoterms.BoundedMatcher")
            .newInstance()
        )
        java_session.udf().register(
            _UDF_NAME,
            matcher,
            spark._jvm.org.apache.spark.sql.types.DataTypes.IntegerType,
        )
        _registered_sessions.add(spark)


def _build_matcher_jar(spark: SparkSession) -> str:
    """Compile the matcher into a JAR with Janino, the compiler Spark uses for code generation.

    Every subsequent streaming query fetches the JAR again, so in local mode it is stored in the ``SparkFiles``
    directory, where it survives cleanup of the shared directory.
    """
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    jar_buffer = io.BytesIO()
    compiler.cook(
        resources.files(__package__).joinpath("BoundedMatcher.java").read_text()
    )
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{name.replace('.', '/')}.class", bytecode)
    jar_dir = (
        f"{SparkFiles.getRootDirectory()}/matcher"
        if is_local(spark)
        else scratch_path(spark, "matcher")
    )
    jar_path = f"{jar_dir}/geoterms-matcher.jar"
    storage = Storage(spark, jar_path)
    storage.write_bytes(jar_path, jar_buffer.getvalue())
    storage.remove_at_exit(jar_dir)
    return storage.uri(jar_path)
