"""Hashtag co-occurrence graph. Posts with the same set of hashtags are aggregated into one weighted set."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import text
from geoterms.operators.components import connected_components
from geoterms.operators.joins import fits_broadcast, lookup_join
from geoterms.operators.matching import with_words
from geoterms.session import cached, materialize

_HASHTAGS_PER_BLOCK = 128
_POSITIONS_PER_SET_SIZE = 64
_STEPS_PER_CHECKPOINT = 5


def _build_set_memberships(posts: DataFrame) -> DataFrame:
    """Return one row per ``hashtag`` in each distinct hashtag set (``set_id``, ``set_size``, ``posts``)."""
    return (
        with_words(posts.filter(F.size(text.stored_hashtags()) > 0))
        .groupBy(F.sort_array(F.array_distinct("tags")).alias("tags"))
        .agg(F.min("record_id").alias("set_id"), F.count("*").alias("posts"))
        .withColumn("set_size", F.size("tags"))
        .select("set_id", "set_size", "posts", F.explode("tags").alias("hashtag"))
    )


def _with_representatives(memberships: DataFrame) -> DataFrame:
    """Return each ``hashtag`` with its ``post_count`` and representative, ``delegate``.

    The representative is the first in sort order among hashtags that appear in exactly the same posts.
    """
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "set_id")).alias(half)
            for half in ("high", "low")
        )
    )
    hashtag_counts = memberships.groupBy("hashtag").agg(
        F.sum("posts").alias("post_count"), fingerprint.alias("sets")
    )
    # Hashtags with identical posts must all appear in a single post, which bounds the window partition size.
    return hashtag_counts.withColumn(
        "delegate", F.min("hashtag").over(Window.partitionBy("sets", "post_count"))
    ).drop("sets")


def _with_prefix_cutoffs(
    memberships: DataFrame, min_together: int, min_overlap: Fraction
) -> DataFrame:
    """Add each set's sort position (``place``, smallest sets first) and each hashtag's prefix cutoff (``cut``).

    ``rest`` counts the posts after the cutoff. These alone are too few to meet the thresholds, so two linked hashtags
    must share a set that is in both of their prefixes.
    """
    numerator, denominator = min_overlap.as_integer_ratio()
    position = F.col("set_size").cast("long") * _POSITIONS_PER_SET_SIZE + F.pmod(
        "set_id", _POSITIONS_PER_SET_SIZE
    )
    positioned = memberships.withColumn("place", position)
    remaining_posts = F.col("onward")
    cutoffs = (
        positioned.groupBy("hashtag", "post_count", "place")
        .agg(F.sum("posts").alias("posts"))
        .withColumn(
            "onward",
            F.sum("posts").over(Window.partitionBy("hashtag").orderBy(F.desc("place"))),
        )
        .filter(
            (remaining_posts >= min_together)
            & (remaining_posts * denominator >= F.col("post_count") * numerator)
        )
        .groupBy("hashtag")
        .agg(
            F.max("place").alias("cut"),
            F.min(remaining_posts - F.col("posts")).alias("rest"),
        )
    )
    return materialize(lookup_join(positioned, materialize(cutoffs), "hashtag"))


def _find_linked_pairs(
    memberships: DataFrame, min_together: int, min_overlap: Fraction
) -> DataFrame:
    """Find linked hashtag pairs using prefix filtering. ``memberships`` must include each hashtag's ``post_count``."""
    numerator, denominator = min_overlap.as_integer_ratio()
    post_counts = F.col("a.post_count"), F.col("b.post_count")

    def meets_thresholds(shared_count: Column) -> Column:
        return (shared_count >= min_together) & (
            shared_count * denominator >= (sum(post_counts) - shared_count) * numerator
        )

    memberships = _with_prefix_cutoffs(memberships, min_together, min_overlap)
    prefix = memberships.filter("place <= cut")
    suffix = memberships.filter("place > cut")
    tag = F.struct("cut", "hashtag", "post_count", "rest")
    num_blocks = F.ceil(F.col("set_size") / _HASHTAGS_PER_BLOCK)
    left = prefix.select(
        "set_id",
        F.pmod(F.xxhash64("hashtag"), num_blocks).alias("block"),
        "posts",
        tag.alias("a"),
    )
    right = prefix.select(
        "set_id",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        tag.alias("b"),
    )
    candidates = materialize(
        left.join(right, ["set_id", "block"])
        .filter((F.col("a") < F.col("b")) & meets_thresholds(F.least(*post_counts)))
        .groupBy("a", "b")
        .agg(F.sum("posts").alias("early"))
        .filter(meets_thresholds(F.col("early") + F.col("a.rest")))
    )
    # ``a`` has the earlier cutoff, so any remaining shared sets are among the few in its suffix.
    unverified = candidates.filter(~meets_thresholds(F.col("early"))).withColumn(
        "hashtag", F.col("a.hashtag")
    )
    exact_counts = (
        unverified.join(suffix.select("hashtag", "set_id", "posts"), "hashtag")
        .withColumn("hashtag", F.col("b.hashtag"))
        .join(memberships, ["hashtag", "set_id"], "left_semi")
        .groupBy("a", "b", "early")
        .agg((F.col("early") + F.sum("posts")).alias("together"))
    )
    linked_pairs = candidates.union(exact_counts.drop("early")).filter(
        meets_thresholds(F.col("early"))
    )
    return linked_pairs.select("a.hashtag", "b.hashtag")


def hashtag_groups(
    posts: DataFrame, *, min_together: int = 2, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return each hashtag with its ``post_count`` and ``group_tag``, the first hashtag of its group in sort order.

    Two hashtags are linked if they co-occur in at least ``min_together`` posts and the Jaccard similarity of their
    posts is at least ``min_overlap``. Groups are the connected components of the resulting graph.

    Most pairs in a set are never counted. Hashtags too rare to be linked are pruned, as are pairs whose post counts
    differ too much. Hashtags that always co-occur, as in a pasted list, are linked directly and reduced to one
    representative. Prefix filtering generates candidates from only as many of a hashtag's smallest sets as an exact
    result requires. The remaining hashtags of a large set are split across tasks.
    """
    memberships = materialize(_build_set_memberships(posts))
    hashtags = materialize(_with_representatives(memberships))
    frequent_tags = hashtags.filter(F.col("post_count") >= min_together)
    is_representative = F.col("hashtag") == F.col("delegate")
    representatives = lookup_join(
        memberships.filter(F.col("set_size") > 1),
        frequent_tags.filter(is_representative),
        "hashtag",
    )
    equivalent_pairs = frequent_tags.filter(~is_representative).select(
        "hashtag", "delegate"
    )
    edges = equivalent_pairs.union(
        _find_linked_pairs(representatives, min_together, min_overlap)
    )
    components = connected_components(edges).withColumnRenamed("node", "hashtag")
    group_sizes = components.groupBy(F.col("root").alias("group_tag")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = hashtags.join(components, "hashtag", "left").withColumn(
        "group_tag", F.coalesce("root", "hashtag")
    )
    return lookup_join(grouped, group_sizes, "group_tag", "left").select(
        "hashtag",
        "post_count",
        "group_tag",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def rank_related_hashtags(
    posts: DataFrame, seed_tag: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score hashtags by personalised PageRank from ``seed_tag``, with edges weighted by co-occurrence count.

    In each iteration, every hashtag distributes a ``damping`` fraction of its score to its neighbours, and the rest
    returns to ``seed_tag``. Scores sum to 1. The result is empty if ``seed_tag`` never co-occurs with another hashtag.
    Edges are never materialised: contributions are summed per set and each member receives the total minus its own,
    so the cost is linear in the set size.
    """
    is_seed = F.col("hashtag") == text.normalize_word(seed_tag)
    degree = F.sum(F.col("posts") * (F.col("set_size") - 1)).alias("degree")
    outgoing = F.col("score") / F.col("degree")
    incoming = (F.sum(outgoing).over(Window.partitionBy("set_id")) - outgoing) * F.col(
        "posts"
    )
    score = (
        F.sum("drawn") * damping + F.when(is_seed, 1 - damping).otherwise(0.0)
    ).alias("score")

    multi_tag_sets = materialize(
        _build_set_memberships(posts).filter(F.col("set_size") > 1)
    )
    # Partition and sort by set once, so the sets need no further shuffle or sort when the scores can be broadcast.
    with cached(
        multi_tag_sets.repartition("set_id").sortWithinPartitions("set_id")
    ) as memberships:
        scores = memberships.groupBy("hashtag").agg(
            degree, F.when(is_seed, 1.0).otherwise(0.0).alias("score")
        )
        can_broadcast = fits_broadcast(scores)
        for step in range(1, steps + 1):
            contributions = lookup_join(
                memberships, scores, "hashtag", small=can_broadcast
            ).withColumn("drawn", incoming)
            scores = contributions.groupBy("hashtag").agg(degree, score)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = materialize(scores)
    return scores.filter(F.col("score") > 0).select("hashtag", "score")
