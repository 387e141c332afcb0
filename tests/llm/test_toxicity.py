"""The insults and their obfuscated variants are synthetic test data."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from geoterms.llm import reports
from geoterms.llm.deobfuscation import Deobfuscator, build_lattice
from geoterms.llm.toxicity import score_toxicity, train_toxicity_model
from geoterms.sources.dataset import load
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATION_CASES = {
    "you 1d10t!": "you idiot!",
    "$TUP!D": "stupid",
    "10ser": "loser",
    "s t u p i d kamo": "stupid kamo",
    "i.d.1.o.t": "idiot",
    "stu-pid": "stupid",
    "st*pid": "stupid",
    "looooser": "loser",
    "foooool": "fool",
    "worthle$$": "worthless",
    "ssttuuppiidd": "stupid",
    "s t u p i d f 0 0 l": "stupid fool",
}


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        " ".join(words(rng, 60) + rng.sample(INSULTS, 2 * (n % 8 == 0)))
        for n in range(800)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (800, 0),
        (9_999, 1),
    ]
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, [*texts, None])),
        labels(spark, label_rows),
    )


def scores(spark, model, texts, **options):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts, **options)), model
    )
    return [
        score for _, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    ]


@pytest.mark.parametrize("text", OBFUSCATION_CASES)
def test_restores_obfuscated_text(model, text):
    assert Deobfuscator(model.ngram_counts).restore(text) == OBFUSCATION_CASES[text]


@pytest.mark.parametrize(
    "text", ["Kamo rita, NESU!! 2013 $5 3.14", "kamo$$$ | rita***", ""]
)
def test_plain_text_is_unchanged(model, text):
    assert Deobfuscator(model.ngram_counts).restore(text) == text


@pytest.mark.parametrize("stretch", ["1d10t", "k.4.m.0", "f00001", "r1-t4*"])
def test_viterbi_matches_exhaustive_search(model, stretch):
    deobfuscator = Deobfuscator(model.ngram_counts)
    paths = [
        ("".join(outputs), sum(log_probs))
        for outputs, log_probs in (
            zip(*arcs) for arcs in product(*build_lattice(stretch))
        )
    ]
    expected, _ = max(
        paths, key=lambda path: path[1] + deobfuscator.follow(" ", f"{path[0]} ")[0]
    )
    assert deobfuscator.best_path(build_lattice(stretch)) == expected


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    filler = generate_text(Random(2), 60)
    clean_score, plain_score, obfuscated_score = scores(
        spark, model, [filler, f"{filler} idiot loser", f"{filler} 1d10t l o s e r"]
    )
    assert clean_score < 0.1 and obfuscated_score == plain_score > 0.9


def test_lexicon_is_not_truncated_and_scores_match_reference(spark):
    rng = Random(4)
    slurs = ["".join(letters) for letters in product("bcdfghjklmnpqrvz", repeat=4)]
    examples = [(slurs, 1)] * 3 + [
        (words(rng, 30) + INSULTS * (n < 5), int(n < 5)) for n in range(100)
    ]
    documents_df = documents(spark, [" ".join(tokens) for tokens, _ in examples])
    trained_model = train_toxicity_model(
        documents_df,
        labels(spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)]),
    )
    assert len(trained_model.lexicon.cues) > len(slurs) > 65_000

    def extract_features(word):
        return [f"{word} ", *(word[:size] for size in (5, 6, 7) if len(word) >= size)]

    feature_counts = Counter()
    toxic_prior = (8 + 1) / (len(examples) + 2)
    for tokens, toxic in examples:
        doc_feature_counts = Counter(
            feature for word in set(tokens) for feature in extract_features(word)
        )
        feature_counts.update(
            {
                (feature, toxic): min(count, 3)
                for feature, count in doc_feature_counts.items()
            }
        )

    def compute_word_weight(word):
        odds = (
            (feature_counts[feature, 1] / toxic_prior + 4)
            / (feature_counts[feature, 0] / (1 - toxic_prior) + 4)
            for feature in extract_features(word)
        )
        return max(math.log(max(odds)) - 1.6, 0)

    def compute_expected_score(tokens):
        density = 100 * sum(map(compute_word_weight, tokens)) / (len(tokens) + 50)
        predictors = (
            1,
            math.log1p(sum(map(compute_word_weight, set(tokens)))),
            math.log1p(density),
        )
        return 1 / (1 + math.exp(-trained_model.coefficients @ predictors))

    token_lists = [
        words(rng, 20) + extra
        for extra in ([], ["bcdf"], ["zvrq", "zvrq"], ["stupidly", "fool"])
    ]
    assert scores(spark, trained_model, map(" ".join, token_lists)) == pytest.approx(
        list(map(compute_expected_score, token_lists))
    )


def test_scores_edge_case_documents(spark, model):
    long_text = generate_text(Random(3), 100_000)
    texts = [
        None,
        "",
        "!!!",
        "a1" * 20_000,
        long_text,
        f"{long_text} {' '.join(INSULTS * 600)}",
    ]
    *clean_scores, toxic_suffix_score = scores(
        spark, model, texts, ids=[None, 1, 1, 2, 3, 4]
    )
    assert max(clean_scores) < 0.5 and toxic_suffix_score > 0.9
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("texts, marks", [([], []), (["idiot", "kamo"], [(0, 0)])])
def test_scores_are_constant_when_a_class_is_missing(spark, texts, marks):
    untrained_model = train_toxicity_model(
        documents(spark, texts), labels(spark, marks)
    )
    [score] = set(scores(spark, untrained_model, ["1d10t", "kamo", None]))
    assert score <= 0.5


def test_holdout_recall_and_false_positive_rate(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    rows = (
        reports.toxicity(spark, dataset_dir)
        .filter("held_out")
        .join(load(spark, dataset_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01
