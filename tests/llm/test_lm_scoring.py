import math
from itertools import pairwise, product
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geoterms.llm import lm_scoring, reports
from geoterms.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from geoterms.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

MODEL = HiddenMarkovModel(
    np.array([0.3, 0.7]),
    np.array([[0.95, 0.05], [0.1, 0.9]]),
    np.array([[0.7, 0.05], [0.25, 0.15], [0.05, 0.8]]),
)
SEQUENCES = [[0, 2], [1], [2, 2, 0, 1, 0], [1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = np.array([0, 2, 3, 8, 10])


def path_probabilities(sequence):
    for path in product(range(2), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, MODEL.start[path[0]] * transition_prob * MODEL.emission[
            sequence, path
        ].prod()


def test_forward_algorithm_sums_over_all_state_paths():
    expected = [
        math.log10(sum(p for _, p in path_probabilities(sequence)))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration():
    expected, counts = np.zeros((2, 6, 2))
    for sequence in SEQUENCES:
        path_probs = dict(path_probabilities(sequence))
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(3 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                (row_indices, path * 2),
                probability / sum(path_probs.values()),
            )
    MODEL.add_expected_counts(SYMBOLS, BOUNDS, counts)
    assert counts == pytest.approx(expected)


def textbook_counts(sequence):
    """Return expected counts and log10 likelihood using log-space forward-backward without chunking."""
    log_transition = np.log(MODEL.transition)
    log_emission = np.log(MODEL.emission[sequence])
    forward, backward = np.zeros((2, len(sequence), 2))
    forward[0] = np.log(MODEL.start) + log_emission[0]
    for t in range(1, len(sequence)):
        forward[t] = (
            np.logaddexp.reduce(forward[t - 1, :, None] + log_transition)
            + log_emission[t]
        )
        backward[-t - 1] = np.logaddexp.reduce(
            log_transition + log_emission[-t] + backward[-t], axis=1
        )
    log_likelihood = np.logaddexp.reduce(forward[-1])
    posteriors = np.exp(forward + backward - log_likelihood)
    transition_counts = np.exp(
        forward[:-1, :, None]
        + log_transition
        + (log_emission + backward)[1:, None, :]
        - log_likelihood
    ).sum(axis=0)
    return np.vstack(
        [posteriors[0], transition_counts, np.eye(3)[sequence].T @ posteriors]
    ), log_likelihood / math.log(10)


def test_long_sequence_counts_match_unchunked_forward_backward():
    rng = np.random.default_rng(1)
    lengths = [512, 5_120, 3, 513, 1_024, 5_000, 1_025]
    sequences = [rng.choice(3, length, p=[0.05, 0.9, 0.05]) for length in lengths]
    counts = np.zeros((6, 2))
    likelihood = MODEL.add_expected_counts(
        np.concatenate(sequences), np.cumsum([0, *lengths]), counts
    )
    expected, expected_likelihood = map(sum, zip(*map(textbook_counts, sequences)))
    assert counts == pytest.approx(expected) and likelihood == pytest.approx(
        expected_likelihood
    )
    assert (counts[0].sum(), counts[1:3].sum()) == pytest.approx(
        (len(lengths), sum(lengths) - len(lengths))
    )


def test_warns_when_model_does_not_converge(spark, caplog):
    sequences_df = spark.createDataFrame(
        pa.table({"symbols": [SYMBOLS.astype(SYMBOL_TYPE).tobytes()]})
    )
    baum_welch(sequences_df, np.ones(3), states=2, passes=1)
    assert "has not settled after 1 passes" in caplog.text


def test_training_recovers_hidden_states_regardless_of_partitioning(spark):
    rng, rows = Random(1), []
    for length in [1_500, *[100] * 60]:
        state, symbols = rng.randrange(2), []
        for _ in range(length):
            symbols += rng.choices(range(3), MODEL.emission[:, state])
            [state] = rng.choices(range(2), MODEL.transition[state])
        rows.append(np.array(symbols, SYMBOL_TYPE).tobytes())
    sequences_df = spark.createDataFrame(pa.table({"symbols": rows}))
    baseline_model, partitioned_model = (
        baum_welch(sequences_df.coalesce(n), np.ones(3), states=2) for n in (1, 3)
    )
    assert baseline_model.emission == pytest.approx(partitioned_model.emission)
    assert baseline_model.emission[
        :, np.argsort(baseline_model.emission[2])
    ] == pytest.approx(MODEL.emission, abs=0.03)


def test_unigram_baseline_matches_reference_sql_and_model_outperforms_it(
    spark, sample_dir
):
    scores = reports.likelihoods(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        connection.register("folds", scores.select(["doc_id", "held_out"]))
        assert_same_rows(
            scores.drop_columns(["score"]),
            pa.table(connection.sql(reports.UNIGRAM_SCORES_SQL)),
        )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() > 0.2 * held_out.n_tokens.sum()


def test_scores_do_not_depend_on_common_word_limit(spark, monkeypatch):
    rng = Random(2)
    docs_df = documents(spark, [generate_text(rng, 100) for _ in range(30)])
    expected = score_documents(
        docs_df, F.col("doc_id") < 5, passes=1, word_symbols=5
    ).toArrow()
    monkeypatch.setattr(lm_scoring, "_COMMON_WORDS", 20)
    assert_same_rows(
        score_documents(docs_df, F.col("doc_id") < 5, passes=1, word_symbols=5),
        expected,
    )


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [None, "A a", "A a", " \n", "a new " * 60_000], ids=[None, 1, 1, 2, 3]
    )
    actual = collect_sorted_rows(
        score_documents(
            with_conflicting_columns(docs_df), F.col("doc_id") == 3, passes=1
        )
    )
    known_token_log_prob = math.log10(5 / 11)
    assert [row[:-1] for row in actual] == [
        (None, False, 1, 1, 8, pytest.approx(known_token_log_prob)),
        *[(1, False, 3, 3, 8, pytest.approx(3 * known_token_log_prob))] * 2,
        (2, False, 1, 1, 8, pytest.approx(known_token_log_prob)),
        (
            3,
            True,
            120_001,
            60_001,
            8,
            pytest.approx(60_001 * known_token_log_prob - 60_000 * math.log10(11)),
        ),
    ]
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_handles_empty_training_set(spark):
    assert collect_sorted_rows(score_documents(documents(spark, []), passes=1)) == []
    [row] = collect_sorted_rows(
        score_documents(documents(spark, ["a"]), F.lit(True), passes=1)
    )
    assert row[:-1] == (0, True, 2, 0, 0, 0)
