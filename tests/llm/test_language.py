import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from geoterms.llm import reports
from geoterms.llm.language import identify_languages, train_language_model
from geoterms.llm.texts import ngram_bucket
from geoterms.sources.dataset import load
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    """Train a model in which the language "two" covers two unrelated writing styles."""
    rng = Random(1)
    styles = ["aa", "bb", "cc"] * 100
    texts = [generate_text(rng, rng.choice([2, 10, 60]), style) for style in styles] + [
        None,
        "123",
        "unlabelled",
    ]
    langs = ["one" if style == "aa" else "two" for style in styles] + [
        "one",
        "digits",
        None,
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, texts, langs=langs))
    )


def verdicts(spark, model, texts):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df.select("doc_id", "lang_pred", "rejected")
        )
    ]


def test_sample_corpus_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, sample_dir
):
    rows = (
        reports.languages(spark, sample_dir)
        .join(load(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.005


def test_each_writing_style_gets_its_own_centroid(spark, model):
    texts = [generate_text(Random(2), 60, style) for style in ("aa", "bb", "cc")]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["one", "two", "two"]
    assert min(row.score for row in predictions) > 0.8


def test_rejects_unknown_languages_but_accepts_short_and_long_texts(spark, model):
    rng = Random(3)
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)
    )
    predictions = verdicts(
        spark,
        model,
        ["Это совсем другой язык", gibberish, "KAMO", generate_text(rng, 300_000)],
    )
    assert [rejected for _, rejected in predictions] == [True, True, False, False]
    assert {lang for lang, _ in predictions} <= {"one", "two"}


def test_long_text_is_not_truncated(spark, model):
    assert verdicts(
        spark, model, ["kamo " + "1 " * 600_000 + generate_text(Random(4), 50, "bb")]
    ) == [("two", False)]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        verdicts(spark, model, [None, "", "12 !?", "\N{COMBINING ACUTE ACCENT}"])
        == [("und", True)] * 4
    )


def test_preserves_input_columns_with_null_and_duplicate_ids(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, ["kamo"] * 3, ids=[None, 1, 1])
    ).drop("score")
    predictions_df = identify_languages(docs_df, model)
    assert collect_sorted_rows(
        predictions_df.drop("lang_pred", "score", "rejected")
    ) == collect_sorted_rows(docs_df)


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = train_language_model(
        documents(spark, ["kamo rita"] * 2, langs=["y", "x"])
    )
    assert verdicts(spark, tied_model, ["kamo"]) == [("x", False)]


@pytest.mark.parametrize("block_centroids", [512, 110])
def test_matches_brute_force_nearest_centroid_search_for_300_languages(
    spark, block_centroids
):
    rng = Random(5)
    alphabets = [rng.sample("abcdefghijklmnopqrstuvwxyzéßñ", 5) for _ in range(300)]
    texts = [
        " ".join("".join(rng.choices(letters, k=4)) for _ in range(30))
        for letters in alphabets * 2
    ]
    train_texts, test_texts = texts[:300], texts[300:]

    def count_ngram_buckets(text):
        padded = f"  {text} "
        ngrams = (
            padded[end - size : end]
            for end in range(3, len(padded) + 1)
            for size in (1, 2, 3)
        )
        return Counter(ngram_bucket(ngram, 15) for ngram in ngrams if ngram != " ")

    doc_freqs = Counter(
        bucket for text in train_texts for bucket in count_ngram_buckets(text)
    )

    def compute_normalized_tfidf(text):
        vector = np.zeros(1 << 15)
        for bucket, count in count_ngram_buckets(text).items():
            vector[bucket] = (1 + math.log(count)) * (
                1 + math.log(301 / (1 + doc_freqs[bucket]))
            )
        return vector / np.linalg.norm(vector)

    cosines = (
        np.array(list(map(compute_normalized_tfidf, test_texts)))
        @ np.array(list(map(compute_normalized_tfidf, train_texts))).T
    )
    trained_model = train_language_model(
        documents(spark, train_texts, langs=[f"l{n}" for n in range(300)])
    )
    predictions_df = identify_languages(
        documents(spark, test_texts), trained_model, block_centroids=block_centroids
    )
    expected = [
        (n, f"l{row.argmax()}", pytest.approx(row.max(), rel=1e-4))
        for n, row in enumerate(cosines)
    ]
    assert (
        collect_sorted_rows(predictions_df.select("doc_id", "lang_pred", "score"))
        == expected
    )


def test_warns_when_centroids_do_not_converge(spark, caplog):
    rng = Random(6)
    texts = [generate_text(rng, 20, rng.choice(["aa", "bb", "cc"])) for _ in range(100)]
    train_language_model(documents(spark, texts, langs=["one"] * 100), passes=1)
    assert "have not settled after 1 passes" in caplog.text


def test_handles_empty_input(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert verdicts(spark, untrained_model, ["kamo", None]) == [
        ("und", False),
        ("und", True),
    ]
    assert verdicts(spark, model, []) == []
