"""Tests for the corpus pipeline. The benchmark item and email address are synthetic."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from geoterms.llm import reports
from geoterms.llm.passes import stage_to_parquet
from geoterms.session import session_settings
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(Random(1), 20)
EMAIL_ADDRESS = "jo.7@mail.example.com"


@pytest.fixture
def folder(spark, tmp_path):
    spark.sql(
        "SELECT 1L AS item_id, :text AS text", args={"text": BENCHMARK_ITEM}
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    with session_settings(spark, {reports.KEY_SETTING: "made-up key"}):
        yield str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    rng = Random(2)
    clean_texts = [generate_text(rng, 120) for _ in range(40)] + [
        generate_text(rng, 3_000)
    ]
    pii_text = f"{generate_text(rng, 80)} {EMAIL_ADDRESS}"
    texts_to_drop = [
        "Это совсем другой язык",
        None,
        "",
        clean_texts[0],
        f"{clean_texts[1]} kamo",
        f"{generate_text(rng, 80)} {BENCHMARK_ITEM}",
    ]
    docs_df = documents(
        spark, [*clean_texts, pii_text, *texts_to_drop], langs=["aa"] * 42 + [None] * 6
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{reports.TOKENIZER}"
    )
    *unchanged_texts, masked_text = (
        tokenizer.decode(tokens[:-1]) for tokens in tokens_by_doc.values()
    )
    assert list(tokens_by_doc) == list(range(42)) and unchanged_texts == clean_texts
    assert len(masked_text) == len(pii_text) and EMAIL_ADDRESS not in masked_text


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", [None, 3, 3]),
        ("near_dedup", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("pii", [None, 1, 2, 3, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, survivors):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(
        spark, ["kamo", None, "", "rita", "rita"], ids=[None, 1, 2, 3, 3]
    )
    result_df = stage_to_parquet(
        run_stage(spark, with_conflicting_columns(docs_df), folder), name
    )
    assert collect_sorted_rows(result_df.select("doc_id")) == list(zip(survivors))
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert (
        collect_sorted_rows(
            stage_to_parquet(run_stage(spark, docs_df.limit(0), folder), name)
        )
        == []
    )
