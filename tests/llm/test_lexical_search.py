import math
import re
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pytest

from geoterms.llm import reports
from geoterms.llm.ball_tree import BallTree, TopK, Query
from geoterms.llm.batches import lengths_to_bounds
from geoterms.llm.lexical_search import RankingConfig, search
from geoterms.sources.dataset import table_path
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

RANKING = RankingConfig(top=10, k1_tenths=8, b_percent=75)


def count_terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def search_brute_force(rows, items):
    doc_term_counts = [
        (doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(terms.total() for _, terms in doc_term_counts)
    doc_freqs = Counter(term for _, terms in doc_term_counts for term in terms)

    def compute_bm25(query_terms, terms):
        length_norm = 25 + 75 * terms.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * length_norm))
            for t in query_terms.elements()
        )

    results = Counter()
    for item_id, text in set(items):
        hits = [
            (doc_id, score)
            for doc_id, terms in doc_term_counts
            if (score := compute_bm25(count_terms(text), terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        results.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:10], 1))
    return results


def run_search(spark, rows, items, **sizes):
    docs_df = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    queries_df = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    return Counter(
        map(
            tuple,
            search(
                with_conflicting_columns(docs_df),
                with_conflicting_columns(queries_df),
                RANKING,
                **sizes,
            ).collect(),
        )
    )


def build_ball_tree(dense):
    vector_ids, term_ids = np.nonzero(dense)
    bounds = lengths_to_bounds(np.bincount(vector_ids, minlength=len(dense)))
    return BallTree(
        np.arange(len(dense)),
        bounds,
        term_ids,
        dense[vector_ids, term_ids],
        np.ones(dense.shape[1]),
    )


@pytest.mark.parametrize("seed", range(30))
def test_ball_tree_finds_exact_top_k_among_large_nearly_equal_values(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 300), 12
    dense = (10**9 + rng.integers(0, 2, shape)) * (
        rng.random(shape) < rng.choice([0.3, 1.0])
    )
    dense[:, 0] = 10**9 + 7
    weights = rng.integers(0, 10**7, 12)
    top_k = TopK(5)
    build_ball_tree(dense).search(Query(np.arange(12), weights), top_k)
    expected = sorted(zip(-(dense @ weights), range(len(dense))))[:5]
    assert list(zip(-top_k.scores, top_k.ids)) == expected


def test_ball_tree_prunes_most_vectors_from_unrelated_topics():
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 32, 4096)
    dense = np.column_stack(
        [
            np.repeat(np.eye(32, dtype=np.int64), 8, axis=1)[topics] * 50,
            np.zeros((4096, 8), int),
        ]
    )
    dense += rng.integers(1, 6, dense.shape) * (rng.random(dense.shape) < 0.2)
    query = Query(np.array([0, 1, 2, 257, 258]), np.full(5, 3))
    top_k = TopK(10)
    build_ball_tree(dense).search(query, top_k)
    assert (
        top_k.scores.tolist()
        == sorted(dense[:, query.terms] @ query.weights, reverse=True)[:10]
    )
    assert top_k.scored < 400


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 700, "shard_entries": 500}])
def test_matches_brute_force_across_block_and_shard_sizes(spark, sizes):
    rng = Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 80), rng.choice(["aa", "bb", "cc"]))
        for _ in range(300)
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), 340), texts + texts[:1] * 40))
    items = list(
        enumerate(
            [
                texts[0],
                *(
                    generate_text(rng, 9, lang)
                    for lang in ("aa", "bb", "cc")
                    for _ in range(4)
                ),
            ]
        )
    )
    assert run_search(spark, rows, items, **sizes) == search_brute_force(rows, items)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Élan_ÉLAN élan"),
        (5, "a-b"),
        (5, "a-b"),
        (None, "A b"),
        (6, "語\xa0語"),
    ]
    rows.append((7, generate_text(Random(2), 200_000) + " needle"))
    items = [
        (1, None),
        (2, ""),
        (3, "b b A"),
        (3, "b b A"),
        (None, "ÉLAN"),
        (4, "needle"),
        (4, "語\xa0語"),
        (5, "q"),
    ]
    assert run_search(spark, rows, items) == search_brute_force(rows, items)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_results(spark, rows, items):
    assert run_search(spark, rows, items) == Counter()


def test_report_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    expected = connection.sql(reports.BM25_TOP_TEN_SQL).fetchall()
    actual = reports.documents_for_benchmark(spark, sample_dir).collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)
