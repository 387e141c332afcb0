import hashlib
import os
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoterms.llm import reports
from geoterms.llm.repeats import remove_duplicate_substrings
from geoterms.llm.suffix_arrays import build_permuted_lcp_array, build_suffix_array
from geoterms.sources.dataset import load
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.work import measured

REPETITIVE_TEXTS = st.lists(
    st.tuples(st.text("ab\x00é", max_size=5), st.integers(1, 12)), max_size=8
).map(lambda parts: "".join(part * n_repeats for part, n_repeats in parts).encode())


def find_repeats_brute_force(rows, min_bytes):
    """Return each row's ID, byte length, duplicate spans and retained bytes by checking all windows of earlier documents."""
    seen_windows, results = set(), []
    for _, same_id_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0])), key=lambda row: row[0]
    ):
        current_windows = set()
        for doc_id, text in same_id_rows:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - min_bytes + 1):
                current_windows.add(data[start : start + min_bytes])
                if data[start : start + min_bytes] in seen_windows:
                    duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            runs = [
                list(offsets)
                for is_duplicate, offsets in groupby(
                    range(len(data)), duplicate_mask.__getitem__
                )
                if is_duplicate
            ]
            retained = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append(
                (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained)
            )
        seen_windows |= current_windows
    return sorted(results, key=repr)


def run_repeat_detection(rows, **options):
    results = remove_duplicate_substrings(rows, **options).collect()
    return sorted(
        (
            (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
            for row in results
        ),
        key=repr,
    )


def generate_overlapping_texts(rng, count):
    passages = [generate_text(rng, rng.randint(3, 40), "cc") for _ in range(12)] + [
        "-=" * 60,
        " " * 70,
    ]

    def generate_fragment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                generate_text(rng, rng.randint(0, 15)),
                passage,
                passage[rng.randrange(len(passage)) :],
            ]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(count)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.one_of(
        st.binary(max_size=60),
        REPETITIVE_TEXTS,
        REPETITIVE_TEXTS.map(lambda data: data * 3),
    )
)
def test_suffix_and_lcp_arrays_match_naive_construction(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(text).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert (
        build_permuted_lcp_array(text, build_suffix_array(text))[expected].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "block_bytes": 4000},
        {"min_bytes": 50, "block_bytes": 4000, "shard_bytes": 6000},
        {"min_bytes": 50, "block_bytes": 8000, "shard_bytes": 900},
        {"min_bytes": 13, "block_bytes": 8000, "shard_bytes": 5000},
        {"min_bytes": 4, "block_bytes": 8000},
    ],
)
def test_matches_brute_force_across_block_and_shard_sizes(spark, sizes):
    rng = Random(5)
    texts = generate_overlapping_texts(rng, 120)
    ids = rng.sample(range(-500, 500), len(texts))
    assert run_repeat_detection(
        documents(spark, texts, ids=ids), **sizes
    ) == find_repeats_brute_force(zip(ids, texts), sizes["min_bytes"])


def test_duplicate_requires_min_length_match_in_single_earlier_document(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 40)[:50] for seed in range(3))
    texts = [
        text_a[:25],
        text_a[25:],
        text_a,
        text_b[:49] + "!",
        text_b,
        text_c + text_c,
        "<" + text_c + ">",
    ]
    assert [
        spans for _, _, spans, _ in run_repeat_detection(documents(spark, texts))
    ] == [[]] * 6 + [[(1, 51)]]


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_handles_edge_case_rows(spark, block_bytes):
    shared_text = generate_text(Random(1), 30)
    other_text = generate_text(Random(2), 30)
    rows = [
        (3, None),
        (4, ""),
        (5, shared_text),
        (5, shared_text),
        (5, other_text),
        (6, shared_text),
        (None, other_text),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows])
    )
    docs_df = docs_df.withColumnsRenamed({"node": "block", "root": "route"})
    assert run_repeat_detection(
        docs_df, block_bytes=block_bytes
    ) == find_repeats_brute_force(rows, 50)
    assert run_repeat_detection(docs_df.limit(0), block_bytes=block_bytes) == []


def test_handles_very_long_and_repetitive_texts(spark):
    long_text = generate_text(Random(3), 150_000)
    texts = [
        "a" * 1_000_000,
        "ab" * 300_000,
        long_text,
        "x" + "a" * 900_000 + "y" + "ba" * 200_000,
        long_text + "!",
    ]
    results = run_repeat_detection(documents(spark, texts), block_bytes=1 << 20)
    assert [retained for *_, retained in results] == [
        *(text.encode() for text in texts[:3]),
        b"xy",
        b"!",
    ]


def test_deduplicates_within_each_block_before_shuffling(spark):
    texts = [f"{doc_id} {generate_text(Random(4), 200)}" for doc_id in range(1500)]
    with measured(spark) as metrics:
        results = run_repeat_detection(documents(spark, texts), block_bytes=1 << 19)
    assert sum(len(retained) > 10 for *_, retained in results) == 1
    assert metrics["shuffled"] < 4 * len(texts)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in find_repeats_brute_force(rows, 50)
    }
    assert (
        set(map(tuple, reports.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
    assert any(n_removed for _, _, n_removed, _, _ in expected)
