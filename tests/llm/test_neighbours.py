import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geoterms.llm import neighbours
from geoterms.llm.neighbours import (
    NNDescentConfig,
    audit_recall,
    find_embedding_duplicates,
    build_neighbour_graph,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, vectors, labels, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def make_embeddings_df(spark, vectors):
    df = embeddings(spark, vectors, [0] * len(vectors)).coalesce(2)
    return df.selectExpr("vec_id AS node", "1L AS copies", "0 AS space", "embedding")


def compute_exact_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def add_gaussian_noise(rng, vectors, stddev):
    return vectors + stddev * rng.standard_normal(vectors.shape)


def test_clusters_larger_than_neighbour_lists_and_blocks_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((600, 32))
    cluster = add_gaussian_noise(rng, np.repeat(base_vectors[:1], 200, axis=0), 0.1)
    vectors = np.concatenate(
        [
            base_vectors,
            add_gaussian_noise(rng, base_vectors[:100], 0.15),
            cluster,
            cluster[:30],
            cluster[:30],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = compute_exact_adjacency(vectors, labels)
    component_ids = np.arange(len(vectors))
    for _ in range(5):
        component_ids = np.minimum(
            component_ids,
            np.where(adjacency, component_ids, len(component_ids)).min(axis=1),
        )
    result_df = find_embedding_duplicates(
        embeddings(spark, vectors, labels), NNDescentConfig(block_rows=32)
    ).drop("recall_bound")
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n, 1.0)
        for n in range(len(vectors))
    ]


def test_near_threshold_links_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((700, 64))
    vectors = add_gaussian_noise(
        rng,
        np.concatenate([centres, centres, np.repeat(centres[:3], 60, axis=0)]),
        0.27,
    )
    expected_links = set(
        zip(*compute_exact_adjacency(vectors, np.zeros(len(vectors))).nonzero())
    )
    graph = build_neighbour_graph(make_embeddings_df(spark, vectors))
    degrees = Counter(dict(collect_sorted_rows(graph.nodes.select("node", "degree"))))
    assert set(
        collect_sorted_rows(graph.links.drop("cosine"))
    ) <= expected_links and degrees <= Counter(node for node, _ in expected_links)
    assert degrees.total() >= 0.97 * len(expected_links) and graph.recall >= 0.98


def test_adjacent_clusters_have_exact_degrees_without_materializing_all_links(spark):
    rng = np.random.default_rng(4)
    centres = np.zeros((2, 32))
    centres[:, :2] = [1, 0], [math.cos(0.42), math.sin(0.42)]
    vectors = add_gaussian_noise(rng, np.repeat(centres, [900, 300], axis=0), 0.015)
    graph = build_neighbour_graph(make_embeddings_df(spark, vectors))
    degrees = compute_exact_adjacency(vectors, np.zeros(len(vectors))).sum(axis=1)
    assert collect_sorted_rows(graph.nodes) == [
        (node, degree, 0) for node, degree in enumerate(degrees)
    ]
    assert graph.links.count() <= 33 * len(vectors)


def test_pairs_and_boundary_vectors_sharing_buckets_with_large_cluster_match_brute_force(
    spark,
):
    rng, axes = np.random.default_rng(5), np.eye(64)
    cluster = add_gaussian_noise(rng, np.repeat(axes[:1], 3000, axis=0), 0.004)
    boundary_vectors = math.cos(0.385) * axes[0] + math.sin(0.385) * axes[1:31]
    pairs = add_gaussian_noise(
        rng,
        np.repeat(math.cos(0.45) * axes[0] + math.sin(0.45) * axes[31:], 2, axis=0),
        0.002,
    )
    vectors = np.concatenate([cluster, boundary_vectors, pairs])
    labels = np.zeros(len(vectors), int)
    adjacency, component_ids = compute_exact_adjacency(vectors, labels), np.arange(
        len(vectors)
    )
    for _ in range(3):
        component_ids = np.minimum(
            component_ids,
            np.where(adjacency, component_ids, len(component_ids)).min(axis=1),
        )
    result_df = find_embedding_duplicates(embeddings(spark, vectors, labels)).select(
        "vec_id", "n_links", "component_id"
    )
    expected_rows = [
        (n, adjacency[n].sum(), component_ids[n]) for n in range(len(vectors))
    ]
    assert (
        sum(
            row != expected
            for row, expected in zip(
                collect_sorted_rows(result_df), expected_rows, strict=True
            )
        )
        == 0
    )


def test_failed_recall_audit_reseeds_or_raises(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SEED_MISS_RATE", 0.6)
    rng = np.random.default_rng(3)
    embeddings_df = make_embeddings_df(
        spark,
        add_gaussian_noise(
            rng, np.repeat(rng.standard_normal((200, 64)), 2, axis=0), 0.2
        ),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        build_neighbour_graph(embeddings_df, NNDescentConfig(max_passes=1))
    graph = build_neighbour_graph(embeddings_df, NNDescentConfig(target_recall=0.9))
    assert graph.passes > 1 and graph.recall >= 0.9


def test_recall_audit_detects_missing_links(spark):
    embeddings_df = make_embeddings_df(
        spark, [[1, 0], [1, 0.01], [0, 1], [0.01, 1], [-1, -1]]
    )
    assert (
        audit_recall(
            embeddings_df,
            spark.sql("VALUES (0L, 1L), (1L, 1L) AS t(node, degree)"),
            NNDescentConfig(),
        )
        == 0.5
    )


def test_fixed_size_audit_bounds_recall_on_sparse_graph(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected_tables = []
    original_to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: collected_tables.append(table := original_to_arrow(df)) or table,
    )
    rng = np.random.default_rng(7)
    base_vectors = rng.standard_normal((5_000, 64))
    embeddings_df = make_embeddings_df(
        spark,
        np.concatenate([base_vectors, add_gaussian_noise(rng, base_vectors[:2], 0.3)]),
    )
    graph = build_neighbour_graph(
        embeddings_df, NNDescentConfig(audit_size=50, twins=500)
    )
    assert (
        sum(
            len(table)
            for table in collected_tables
            if "embedding" in table.column_names
        )
        == 550
    )
    assert (
        graph.twin_recalls[0] < 0.9
        and graph.recall >= 0.98
        and 0.96 < graph.recall_bound < graph.recall
    )
    assert collect_sorted_rows(graph.nodes) == [
        (0, 1, 0),
        (1, 1, 1),
        (5_000, 1, 0),
        (5_001, 1, 1),
    ]


def test_nn_descent_reaches_target_recall_without_reseeding(spark):
    rng = np.random.default_rng(8)
    vectors = (
        rng.standard_normal((2_000, 10))
        @ np.linalg.qr(rng.standard_normal((64, 10)))[0].T
    )
    graph = build_neighbour_graph(make_embeddings_df(spark, vectors))
    adjacency = compute_exact_adjacency(vectors, np.zeros(len(vectors)))
    assert (
        graph.seedings == 1
        and graph.twin_recalls[0] < 0.85
        and graph.twin_recalls[-1] >= 0.98
    )
    assert graph.links.count() >= 0.98 * adjacency.sum() > 0


def test_large_cluster_does_not_stop_nn_descent_early_or_mask_missed_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_SEED_MISS_RATE", 0.6)
    rng = np.random.default_rng(6)
    pairs = add_gaussian_noise(
        rng, np.repeat(rng.standard_normal((40, 64)), 2, axis=0), 0.2
    )
    cluster = add_gaussian_noise(
        rng, np.repeat(rng.standard_normal((1, 64)), 3000, axis=0), 0.03
    )
    embeddings_df = make_embeddings_df(
        spark, np.concatenate([pairs, rng.standard_normal((1000, 64)), cluster])
    )
    with pytest.raises(RuntimeError, match="not settled"):
        build_neighbour_graph(embeddings_df, NNDescentConfig(max_passes=1))
    # With target_recall=0, a second pass runs only if the neighbour lists are still improving.
    assert (
        build_neighbour_graph(
            embeddings_df, NNDescentConfig(target_recall=0, max_passes=2)
        ).passes
        == 2
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    vectors = [
        [1, 2],
        [1, 2],
        [1e300, 2e300],
        [1, 2],
        [1, 2],
        [1, 2],
        [1, 2, 0],
        [1, 2],
        *invalid_vectors,
    ]
    labels = [1, 1, 1, 2, None, None, 1, 1] + [1] * 12
    ids = [0, 0, 1, 2, 3, 4, 5, None, *range(6, 18)]
    result_df = find_embedding_duplicates(embeddings(spark, vectors, labels, ids)).drop(
        "audited_recall", "recall_bound"
    )
    singletons = [(n, 0, n, True) for n in range(2, 18)]
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(find_embedding_duplicates(embeddings(spark, [], []))) == []
    )
