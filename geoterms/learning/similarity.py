"""Find words that are distributionally similar to a tracked term, which a search for that term would miss.

Each word is represented by its context words, weighted by positive pointwise mutual information (PPMI) with context
distribution smoothing (Levy, Goldberg and Dagan, "Improving Distributional Similarity with Lessons Learned from Word
Embeddings", 2015). The vectors are kept as sparse DataFrames, so the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.operators.joins import fits_broadcast, lookup_join
from geoterms.operators.matching import normalize_terms, with_words
from geoterms.operators.ranking import top_n_per_group
from geoterms.session import materialize

_CONTEXT_SMOOTHING = 0.75


def count_cooccurrences(posts: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences within ``window`` positions for each pair of distinct words, where ``low`` < ``high``."""
    neighbours = (
        with_words(posts)
        .select("words", F.posexplode_outer("words").alias("position", "word"))
        .select(
            "word",
            F.explode(F.slice("words", F.col("position") + 2, window)).alias("other"),
        )
        .filter(F.col("word") != F.col("other"))
    )
    pair_keys = F.least("word", "other").alias("low"), F.greatest(
        "word", "other"
    ).alias("high")
    return neighbours.groupBy(*pair_keys).agg(F.count("*").alias("together"))


def build_word_vectors(
    posts: DataFrame, *, window: int = 2, min_together: int = 3
) -> DataFrame:
    """Return the PMI ``weight``, where positive, of ``word`` and ``context`` pairs seen at least ``min_together`` times."""
    both_directions = F.array(
        F.struct(F.col("low").alias("word"), F.col("high").alias("context")),
        F.struct(F.col("high").alias("word"), F.col("low").alias("context")),
    )
    pairs = materialize(count_cooccurrences(posts, window)).select(
        F.inline(both_directions), "together"
    )
    totals = materialize(pairs.groupBy("word").agg(F.sum("together").alias("total")))
    smoothed_count = F.pow("total", _CONTEXT_SMOOTHING)
    smoothed_total = totals.agg(F.sum(smoothed_count)).first()[0]
    context_probs = totals.select(
        F.col("word").alias("context"),
        (smoothed_count / F.lit(smoothed_total)).alias("chance"),
    )
    can_broadcast = fits_broadcast(totals)
    with_totals = lookup_join(
        pairs.filter(F.col("together") >= min_together),
        totals,
        "word",
        small=can_broadcast,
    )
    return (
        lookup_join(with_totals, context_probs, "context", small=can_broadcast)
        .select(
            "word",
            "context",
            F.log(F.col("together") / F.col("total") / F.col("chance")).alias("weight"),
        )
        .filter(F.col("weight") > 0)
    )


def find_similar_words(
    posts: DataFrame,
    terms: DataFrame,
    *,
    limit: int = 10,
    min_shared: int = 2,
    **vector_options,
) -> DataFrame:
    """Return the top words for each term by cosine ``similarity``, using vectors from :func:`build_word_vectors`.

    ``shared_contexts`` is the number of contexts supporting a suggestion. Words are joined to terms only on shared
    contexts and are never compared with each other.
    """
    vectors = materialize(build_word_vectors(posts, **vector_options))
    norms = vectors.groupBy("word").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    term_vectors = lookup_join(
        vectors, normalize_terms(terms).join(norms, "word"), "word"
    ).select(
        "term_id",
        F.col("word").alias("term"),
        "context",
        (F.col("weight") / F.col("length")).alias("term_weight"),
    )
    scored = (
        lookup_join(vectors, term_vectors, "context")
        .filter(F.col("word") != F.col("term"))
        .groupBy("term_id", "word")
        .agg(
            F.sum(F.col("weight") * F.col("term_weight")).alias("product"),
            F.count("*").alias("shared_contexts"),
        )
        .filter(F.col("shared_contexts") >= min_shared)
        .join(norms, "word")
        .withColumn("similarity", F.round(F.col("product") / F.col("length"), 9))
    )
    top_matches = top_n_per_group(
        scored, "term_id", [F.desc("similarity"), "word"], limit
    )
    return top_matches.join(terms, "term_id").select(
        "term_id", "term", "rank", "word", "similarity", "shared_contexts"
    )
