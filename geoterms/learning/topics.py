"""Unsupervised topic modelling for posts.

A short post has a single topic, so this fits a mixture of unigrams (Nigam et al., "Text Classification from Labeled and
Unlabeled Documents using EM", 2000). Half of every post is attributed to a background distribution, which keeps common
words out of the topics without a stop word list. The first topic is pure background, so that generic posts do not
dominate a small topic.

Each expectation-maximisation (EM) iteration scans all posts once: tasks emit expected counts for the words in their
partition, Spark sums them by word, and only the model is collected. No word is dropped: feature hashing maps words to a
fixed number of slots, which bounds the model size regardless of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.operators.circles import join_areas
from geoterms.operators.matching import with_words
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_EVERYDAY_SHARE = 0.5
_CANDIDATES_PER_TOPIC = 10
_LABEL_WORDS = 8
_SLOTS = 1 << 18
_SKETCH_SIZE = 48
_BAGS_PER_BLOCK = 128
_WORDS_PER_BATCH = 1 << 13
# Approximate number of values gathered per summation step, regardless of how many words a batch has.
_GATHERED_VALUES = 1 << 15
# A task aggregates and flushes its buffered word pairs once it holds more than this many.
_HELD_PAIRS = 1 << 24
_MAX_PASSES = 200
_SAME_TOPIC_COSINE = 0.9
# Minimum fraction of a seed's likelihood gain that must not already be covered by earlier seeds.
_LEAST_NOVELTY = 0.25
_RESULT = "area_id BIGINT, day STRING, topic INT, top_words STRING, post_count BIGINT, share DOUBLE"

# Takes a batch's words as parallel arrays (ascending post index, word index) and the batch size, and returns each
# post's weight for each topic.
WeightFunction = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class TopicModel:
    """The used hash ``slots``, each slot's most frequent word, and the background (``everyday``) and topic distributions."""

    slots: np.ndarray
    vocabulary: list[str]
    everyday: np.ndarray
    priors: np.ndarray
    distributions: np.ndarray

    def blended(self) -> np.ndarray:
        """Return each topic's word probabilities, interpolated with the background distribution."""
        return (
            _EVERYDAY_SHARE * self.everyday + (1 - _EVERYDAY_SHARE) * self.distributions
        )

    def weigher(self) -> WeightFunction:
        return partial(
            _compute_posteriors,
            np.log(self.priors),
            _transpose_contiguous(np.log(self.blended())),
        )

    def top_words(self, count: int = _LABEL_WORDS) -> list[list[str]]:
        """Return the words that best distinguish each topic from the background distribution."""
        salience = self.blended() * np.log(self.blended() / self.everyday)
        return [
            [self.vocabulary[i] for i in np.argsort(-row, kind="stable")[:count]]
            for row in salience
        ]


def fit_topics(
    posts: DataFrame, *, topics: int = 20, tolerance: float = 0.01
) -> TopicModel | None:
    """Fit up to ``topics`` topics plus the background topic. Return None if the posts contain no words.

    Iterates until the total variation distance between successive models is below ``tolerance``. Raises RuntimeError
    if the model does not converge.
    """
    tokenized = materialize(
        with_words(posts).select(F.array_distinct("words").alias("words"))
    )
    word_counts = (
        tokenized.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    most_frequent_word = F.min_by("word", F.struct(-F.col("count"), "word")).alias(
        "word"
    )
    slot_counts = word_counts.groupBy(_hash_slot(F.col("word")).alias("slot")).agg(
        most_frequent_word, F.sum("count").alias("count")
    )
    slot_counts = slot_counts.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    if not len(slot_counts):
        return None
    slots = slot_counts["slot"].to_numpy()
    vocabulary = slot_counts["word"].to_pylist()
    background = _normalize_rows(slot_counts["count"].to_numpy())
    bags = _materialize_in_blocks(tokenized.select(_bag_of_words().alias("bag")))
    return _fit_until_converged(
        bags, _init_topic_model(bags, slots, vocabulary, background, topics), tolerance
    )


def _materialize_in_blocks(bags: DataFrame) -> DataFrame:
    """Materialize many bags per row, because the per-row read overhead far exceeds the cost of a bag's few words."""

    def pack_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, len(batch), _BAGS_PER_BLOCK), len(batch)]
            yield pa.record_batch(
                {"bags": pa.ListArray.from_arrays(offsets, batch["bag"])}
            )

    return materialize(bags.mapInArrow(pack_bags, "bags ARRAY<ARRAY<INT>>")).select(
        F.explode("bags").alias("bag")
    )


def _init_topic_model(
    bags: DataFrame,
    slots: np.ndarray,
    vocabulary: list[str],
    background: np.ndarray,
    topics: int,
) -> TopicModel:
    """Create the background topic and seed the others from the co-occurrence counts of high-cohesion words."""
    candidates = np.argsort(
        -_compute_word_cohesion(bags, slots, background), kind="stable"
    )[: topics * _CANDIDATES_PER_TOPIC]
    cooccurrences = materialize(_count_candidate_cooccurrences(bags, slots[candidates]))
    selected = _select_diverse_seeds(
        _compute_likelihood_gains(cooccurrences, slots, background, candidates), topics
    )
    seed_rows = cooccurrences.filter(F.col("candidate").isin(selected)).toArrow()
    seed_counts = np.zeros((len(selected), len(slots)))
    seed_counts[
        _places(seed_rows["candidate"], selected), _places(seed_rows["slot"], slots)
    ] = seed_rows["count"]
    priors = _normalize_rows(
        np.array(
            [bags.count(), *seed_counts[np.arange(len(selected)), candidates[selected]]]
        )
    )
    return TopicModel(
        slots,
        vocabulary,
        background,
        priors,
        np.vstack([background, _normalize_rows(seed_counts)]),
    )


def _fit_until_converged(
    bags: DataFrame, model: TopicModel, tolerance: float
) -> TopicModel:
    for _ in range(_MAX_PASSES):
        counts = _compute_expected_counts(
            bags, model.slots, model.weigher(), len(model.priors)
        )
        topic_word_counts = (
            counts[:, :-1] * model.distributions / model.blended() + model.everyday
        )
        topic_word_counts[0] = model.everyday
        merge_matrix = _build_topic_merge_matrix(topic_word_counts)
        previous_joint = model.priors[:, None] * model.blended()
        model = replace(
            model,
            priors=_normalize_rows(merge_matrix @ counts[:, -1] + 1),
            distributions=_normalize_rows(merge_matrix @ topic_word_counts),
        )
        if (
            np.abs(
                model.priors[:, None] * model.blended() - merge_matrix @ previous_joint
            ).sum()
            / 2
            < tolerance
        ):
            return model
    raise RuntimeError(
        f"the topics are not settled after {_MAX_PASSES} passes; allow a greater tolerance"
    )


def assign_topics(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Add each post's most likely ``topic``, numbered from 1, or 0 if the post has no in-vocabulary words."""
    slot_index = _build_slot_index(model.slots)
    weight_fn = model.weigher()

    @F.arrow_udf("int")
    def predict_topic(bags: pa.Array) -> pa.Array:
        post, word = _flatten_known_words(bags, slot_index)
        has_words = np.bincount(post, minlength=len(bags)) > 0
        return pa.array(
            np.where(has_words, weight_fn(post, word, len(bags)).argmax(axis=0) + 1, 0),
            pa.int32(),
        )

    return with_words(posts).withColumn("topic", predict_topic(_bag_of_words()))


def summarise_topics_by_area(
    posts: DataFrame, areas: DataFrame, **fit_options: float
) -> DataFrame:
    """Return each topic's ``top_words``, post count and ``share`` of posts, per area and UTC day."""
    model = fit_topics(posts, **fit_options)
    if model is None:
        return posts.sparkSession.createDataFrame([], _RESULT)
    labels = F.lit(["", *(", ".join(words) for words in model.top_words())])
    daily_total = F.sum("post_count").over(Window.partitionBy("area_id", "day"))
    return (
        join_areas(
            assign_topics(filter_dated_posts(located(posts)), model).select(
                "lon", "lat", "day", "topic"
            ),
            areas,
        )
        .groupBy("area_id", "day", "topic")
        .agg(F.count("*").alias("post_count"))
        .select(
            "area_id",
            times.day_label(),
            "topic",
            F.get(labels, "topic").alias("top_words"),
            "post_count",
            (F.col("post_count") / daily_total).alias("share"),
        )
    )


def _hash_slot(word: Column) -> Column:
    return F.pmod(F.hash(word), _SLOTS)


def _bag_of_words() -> Column:
    return F.array_distinct(F.transform("words", _hash_slot))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _build_topic_merge_matrix(word_counts: np.ndarray) -> np.ndarray:
    """Build a matrix that merges near-duplicate topics, which would otherwise split a single topic's share."""
    unit_vectors = word_counts / np.linalg.norm(word_counts, axis=1, keepdims=True)
    merge_targets = (unit_vectors @ unit_vectors.T >= _SAME_TOPIC_COSINE).argmax(axis=0)
    return (np.unique(merge_targets)[:, None] == merge_targets).astype(float)


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    """Map every possible hash slot to its index in ``slots``, or -1 if absent."""
    slot_index = np.full(_SLOTS, -1)
    slot_index[slots] = np.arange(len(slots))
    return slot_index


def _flatten_known_words(
    bags: pa.Array, slot_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word = slot_index.take(bags.flatten().to_numpy())
    return pc.list_parent_indices(bags).to_numpy()[word >= 0], word[word >= 0]


def _group_posts_by_word(
    post: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, the post indices grouped by word, and the size of each group."""
    pairs = np.sort(word << 32 | post)
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    return pairs[starts] >> 32, pairs & 0xFFFFFFFF, np.diff(starts, append=len(pairs))


def _segment_sums(
    matrix: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``matrix[rows]`` over consecutive segments of the given lengths.

    Segments of equal length are batched and summed by whole rows, which is much faster than one pass per column.
    """
    sums = np.zeros((len(lengths), matrix.shape[1]))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths)
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    for length, group in zip(
        unique_lengths.tolist(), np.split(order, group_starts[1:])
    ):
        offsets = np.arange(length)[:, None]
        batch_size = _GATHERED_VALUES // (length * matrix.shape[1] + 1) + 1
        for batch_start in range(0, len(group), batch_size):
            segments = group[batch_start : batch_start + batch_size]
            sums[segments] = matrix.take(
                rows.take(starts[segments] + offsets), axis=0
            ).sum(axis=0, dtype=float)
    return sums


def _transpose_contiguous(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix.T)


def _places(
    values: pa.Array | pa.ChunkedArray, value_set: np.ndarray | list[int]
) -> np.ndarray:
    return pc.index_in(values, pa.array(value_set)).to_numpy()


def _compute_word_cohesion(
    bags: DataFrame, slots: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Score each word by how much the other words in its posts overlap, beyond what is expected by chance.

    Uses a random projection to avoid counting word pairs. Each word gets a low-dimensional random vector, with a larger
    norm for rarer words, and each post the sum of its word vectors. When summed over a word's posts, shared words
    accumulate while the rest cancel out.
    """

    def build_random_vectors() -> np.ndarray:
        rng = np.random.default_rng(0)
        scales = np.log(background)
        rows = (
            rng.choice([-1.0, 1.0], len(slots)) * scales for _ in range(_SKETCH_SIZE)
        )
        return np.array([(row - row @ background).astype(np.float32) for row in rows])

    def sketch_posts(
        vectors: np.ndarray, post: np.ndarray, word: np.ndarray, posts: int
    ) -> np.ndarray:
        weights = 1 / np.maximum(np.bincount(post, minlength=posts), 1)
        means = _sum_by_post(vectors, post, word, posts) * weights
        return np.vstack(
            [
                means,
                means * weights,
                (means**2).sum(axis=0),
                weights,
                weights**2,
                np.ones(posts),
            ]
        )

    def score_cohesion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_vectors = build_random_vectors()
        for batch in batches:
            vectors = all_vectors[:, batch["word"]]
            sums = np.array(batch.columns[1:])
            (means, weighted_means), (
                squared_norms,
                weights,
                squared_weights,
                post_counts,
            ) = (np.split(sums[:-4], 2), sums[-4:])
            all_pairs = ((means - weights * vectors) ** 2).sum(axis=0)
            self_pairs = squared_norms + (
                vectors * (squared_weights * vectors - 2 * weighted_means)
            ).sum(axis=0)
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "cohesion": (all_pairs - self_pairs) / post_counts,
                }
            )

    sums = _sum_by_word(
        bags,
        slots,
        lambda: partial(sketch_posts, _transpose_contiguous(build_random_vectors())),
        2 * _SKETCH_SIZE + 4,
    )
    scores = sums.filter(F.col("word") < len(slots)).mapInArrow(
        score_cohesion, "word BIGINT, cohesion DOUBLE"
    )
    return scores.toArrow().sort_by("word")["cohesion"].to_numpy()


def _compute_posteriors(
    log_priors: np.ndarray,
    log_chances: np.ndarray,
    post: np.ndarray,
    word: np.ndarray,
    posts: int,
) -> np.ndarray:
    log_joint = _sum_by_post(log_chances, post, word, posts) + log_priors[:, None]
    unnormalized = np.exp(log_joint - log_joint.max(axis=0))
    return unnormalized / unnormalized.sum(axis=0)


def _compute_expected_counts(
    bags: DataFrame, slots: np.ndarray, weight_fn: WeightFunction, topics: int
) -> np.ndarray:
    """Return one row per topic with the expected count of each word, followed by the expected post count."""
    return np.array(
        _sum_by_word(bags, slots, lambda: weight_fn, topics)
        .toArrow()
        .sort_by("word")
        .columns[1:]
    )


def _sum_by_post(
    matrix: np.ndarray, post: np.ndarray, word: np.ndarray, posts: int
) -> np.ndarray:
    """Sum the ``matrix`` rows for each post's words, returning one column per post."""
    return _transpose_contiguous(
        _segment_sums(matrix, word, np.bincount(post, minlength=posts))
    )


def _sum_by_word(
    bags: DataFrame,
    slots: np.ndarray,
    make_weight_fn: Callable[[], WeightFunction],
    width: int,
) -> DataFrame:
    """Sum the ``width`` per-post weights by ``word`` index. An extra sentinel index holds the totals over all posts.

    Each task accumulates and shuffles sums only for the words in its partition, and emits each word once.
    """
    sum_columns = [f"sum_{i}" for i in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_index = _build_slot_index(slots)
        weight_fn = make_weight_fn()
        # Assign rows to words in first-seen order, so unused rows are never touched and take no memory.
        seen_words = np.array([len(slots)])
        word_to_row = np.zeros(len(slots), int)
        sums = np.zeros((len(slots) + 1, width))
        for batch in batches:
            post, word = _flatten_known_words(batch["bag"], slot_index)
            weights, (words, posts, lengths) = weight_fn(
                post, word, len(batch)
            ), _group_posts_by_word(post, word)
            new_words = words[word_to_row[words] == 0]
            word_to_row[new_words], seen_words = len(seen_words) + np.arange(
                len(new_words)
            ), np.append(seen_words, new_words)
            sums[0] += weights.sum(axis=1)
            sums[word_to_row[words]] += _segment_sums(
                _transpose_contiguous(weights), posts, lengths
            )
        for start in range(0, len(seen_words), _WORDS_PER_BATCH):
            words = seen_words[start : start + _WORDS_PER_BATCH]
            yield pa.record_batch(
                [words, *_transpose_contiguous(sums[start : start + len(words)])],
                ["word", *sum_columns],
            )

    partial_sums = bags.mapInArrow(
        sum_partition,
        ", ".join(["word BIGINT", *(f"{name} DOUBLE" for name in sum_columns)]),
    )
    return (
        partial_sums.repartition("word")
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )


def _count_candidate_cooccurrences(
    bags: DataFrame, candidates: np.ndarray
) -> DataFrame:
    """Count the posts containing each pair of ``candidate`` (an index into the ``candidates`` slots) and ``slot``."""

    def emit_counts(buffer: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for candidate, cooccurring_slots in buffer.items():
            slot, count = np.unique(
                np.concatenate(cooccurring_slots), return_counts=True
            )
            yield pa.record_batch(
                {
                    "candidate": np.full(len(slot), candidate),
                    "slot": slot,
                    "count": count,
                }
            )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_index = _build_slot_index(candidates)
        buffer = {}
        num_pairs = 0
        for batch in batches:
            batch_candidates, posts, lengths = _group_posts_by_word(
                *_flatten_known_words(batch["bag"], slot_index)
            )
            for candidate, candidate_posts in zip(
                batch_candidates, np.split(posts, np.cumsum(lengths))
            ):
                cooccurring_slots = (
                    batch["bag"].take(candidate_posts).flatten().to_numpy()
                )
                buffer.setdefault(candidate, []).append(cooccurring_slots)
                num_pairs += len(cooccurring_slots)
                if num_pairs > _HELD_PAIRS:
                    yield from emit_counts(buffer)
                    buffer, num_pairs = {}, 0
        yield from emit_counts(buffer)

    partial_counts = bags.mapInArrow(
        count_pairs, "candidate BIGINT, slot INT, count BIGINT"
    )
    return partial_counts.groupBy("candidate", "slot").agg(
        F.sum("count").alias("count")
    )


def _compute_likelihood_gains(
    cooccurrences: DataFrame,
    slots: np.ndarray,
    background: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Compute each candidate topic's log-likelihood gain over the background on every other candidate's co-occurrences.

    ``cooccurrences`` holds the post ``count`` per ``candidate`` and ``slot``, which also defines the candidate topics.
    Tasks process the slots in batches.
    """
    totals = (
        cooccurrences.groupBy("candidate")
        .agg(F.sum("count"))
        .toArrow()
        .sort_by("candidate")[1]
        .to_numpy()
    )

    def accumulate_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = np.zeros((len(candidates), len(candidates)))
        for batch in batches:
            words = _places(batch["slot"], slots)
            count_matrix = np.zeros((len(candidates), len(batch)))
            candidate, count = batch["counts"].flatten().flatten()
            count_matrix[candidate, pc.list_parent_indices(batch["counts"])] = count
            likelihood_ratios = (
                _EVERYDAY_SHARE
                + (1 - _EVERYDAY_SHARE)
                * count_matrix
                / totals[:, None]
                / background[words]
            )
            gains += (
                np.log(likelihood_ratios)
                @ (count_matrix * (candidates[:, None] != words)).T
            )
        yield pa.record_batch({"cell": np.arange(gains.size), "gain": gains.ravel()})

    by_slot = cooccurrences.groupBy("slot").agg(
        F.collect_list(F.struct("candidate", "count")).alias("counts")
    )
    cells = (
        by_slot.mapInArrow(accumulate_gains, "cell BIGINT, gain DOUBLE")
        .groupBy("cell")
        .agg(F.sum("gain"))
    )
    return cells.toArrow().sort_by("cell")[1].to_numpy().reshape(
        len(candidates), -1
    ) * (1 - np.eye(len(candidates)))


def _select_diverse_seeds(gains: np.ndarray, topics: int) -> list[int]:
    """Greedily select the seeds with the best combined gain over all candidates (see :func:`_compute_likelihood_gains`)."""
    selected, best_gains = [], np.zeros(len(gains))
    for _ in range(topics):
        marginal_gains = np.maximum(gains - best_gains, 0).sum(axis=1)
        marginal_gains[
            marginal_gains < _LEAST_NOVELTY * np.maximum(gains, 0).sum(axis=1)
        ] = 0
        if selected and marginal_gains.max() <= 0:
            break
        selected.append(int(marginal_gains.argmax()))
        best_gains = np.maximum(best_gains, gains[selected[-1]])
    return selected
