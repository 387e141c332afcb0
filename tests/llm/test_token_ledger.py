from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from geoterms.llm.encoders import Vocabulary
from geoterms.llm.token_ledger import TokenLedger, count_tokens, tokenizer_version
from tests.compare import collect_sorted_rows
from tests.failures import stopped_after_publishing, stopped_before_publishing
from tests.llm.corpus import documents, with_conflicting_columns

COLUMNS = {
    "doc_id": "int64",
    "source": "string",
    "lang": "string",
    "tokenizer": "string",
    "n_tokens": "int64",
}


@pytest.fixture
def ledger(spark, table):
    return TokenLedger(spark, table)


def counts(spark, *rows):
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def test_totals_match_full_recompute_after_random_upserts_and_deletes(spark, ledger):
    rng, expected_state = Random(1), {}
    for batch in range(4):
        keys = {(rng.randrange(40), rng.choice(["v1", "v2"])) for _ in range(30)}
        upserts = {
            key: (rng.choice("ab"), rng.choice(["en", None]), rng.randrange(3))
            for key in sorted(keys)
        }
        deleted_ids = rng.sample(range(45), 5)
        rows = [
            (doc_id, source, lang, version, n_tokens)
            for (doc_id, version), (source, lang, n_tokens) in upserts.items()
        ]
        assert ledger.commit(
            f"batch-{batch}", counts(spark, *rows), counts(spark, *zip(deleted_ids))
        )
        if batch == 2:
            ledger.compact()
        expected_state = {
            key: value
            for key, value in (expected_state | upserts).items()
            if key[0] not in deleted_ids
        }
        groups = defaultdict(list)
        for (_, version), (source, lang, n_tokens) in expected_state.items():
            groups[source, lang, version].append(n_tokens)
        assert set(collect_sorted_rows(ledger.totals())) == {
            (*group, len(token_counts), sum(token_counts))
            for group, token_counts in groups.items()
        }
    assert not ledger.commit("batch-0", counts(spark, (1, "late", "en", "v1", 9)))


def test_interrupted_or_replayed_batch_is_applied_exactly_once(spark, ledger):
    batch_df = counts(spark, (None, "web", "en", "v1", 5))
    with stopped_before_publishing():
        ledger.commit("monday", batch_df)
    assert collect_sorted_rows(ledger.totals()) == []
    with stopped_after_publishing():
        ledger.commit("monday", batch_df)
    assert not ledger.commit("monday", batch_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 5)]


def test_handles_empty_batches_ties_and_nulls(spark, ledger):
    assert (
        ledger.commit("empty", counts(spark))
        and ledger.commit("nothing")
        and collect_sorted_rows(ledger.totals()) == []
    )
    duplicate_key_rows = [
        (1, "a", "en", "v1", 5),
        (1, "b", "en", "v1", 5),
        (1, "c", "en", "v1", 4),
    ]
    ledger.commit(
        "odd",
        counts(
            spark,
            *duplicate_key_rows,
            (2, None, None, None, None),
            *[(None, "b", "en", "v1", 1)] * 2,
        ),
    )
    assert collect_sorted_rows(ledger.totals()) == [
        (None, None, None, 1, 0),
        ("b", "en", "v1", 3, 7),
    ]
    ledger.commit("gone", deleted=counts(spark, (1,), (1,), (2,), (None,)))
    assert collect_sorted_rows(ledger.totals()) == [("b", "en", "v1", 2, 2)]


def test_counts_tokens_for_each_vocabulary_without_truncation(spark):
    vocabularies = [
        Vocabulary.read(name)
        for name in ("byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken")
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", " the" * 400_000], ids=[None, 1, 2])
    )
    assert collect_sorted_rows(count_tokens(docs_df, vocabularies)) == [
        (doc_id, None, None, tokenizer_version(vocabulary), n_tokens)
        for doc_id, n_tokens in ((None, 0), (1, 0), (2, 400_000))
        for vocabulary in vocabularies
    ]
    assert collect_sorted_rows(count_tokens(documents(spark, []), vocabularies)) == []
