import hashlib
import os
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from geoterms.llm import reports
from geoterms.llm.alignment import (
    align_tokens,
    describe_alignments,
    link_counts,
    score_links,
)
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.fragments import Aligner, Fragment, split_byte_ranges
from geoterms.sources.dataset import load
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)
TEXT_PARTS = [
    *"the ing é 日本語 😀 's 2027 ... <|endoftext|> <s>".split(),
    *" " * 6,
    *"\n\t\xa0\u2003\u3000\x85\x00",
]
TEXTS = st.lists(st.sampled_from(TEXT_PARTS), min_size=1, max_size=60).map("".join)


@cache
def vocabularies():
    return Vocabulary.read(reports.TOKENIZER), Vocabulary.read(reports.OTHER_TOKENIZER)


@cache
def aligner():
    return Aligner(*vocabularies())


@cache
def libraries():
    a_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], reports.TOKENIZER)
    )
    a_tokenizer.encode_special_tokens = True
    b_path = os.path.join(os.environ["TOKENIZER_DIR"], reports.OTHER_TOKENIZER)
    return a_tokenizer, sentencepiece.SentencePieceProcessor(model_file=b_path)


def compute_reference_groups(text):
    """Compute the expected alignment groups by tokenizing the full text with each library directly."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [b_tokenizer.id_to_piece(b_id).replace("▁", " ") for b_id in b_ids]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if b_tokenizer.is_byte(b_id) else piece.encode()
        for b_id, piece in zip(b_ids, pieces)
    ]
    if not text or b"".join(b_bytes) != b" " + text.encode():
        return []
    a_ids_by_end = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_ids_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted({*a_ids_by_end, *b_ids_by_end}):
        for side, ids_by_end in zip(groups[-1], (a_ids_by_end, b_ids_by_end)):
            side += [ids_by_end[end]] if end in ids_by_end else []
        if end in a_ids_by_end and end in b_ids_by_end:
            groups.append(([], []))
    return groups[:-1]


def align_brute_force(rows):
    alignments = [
        (doc_id, compute_reference_groups(text), Counter()) for doc_id, text in rows
    ]
    for _, groups, links in alignments:
        for a, b in groups:
            links.update(
                {
                    (x, y): m * n
                    for (x, m), (y, n) in product(
                        Counter(a).items(), Counter(b).items()
                    )
                }
            )
    doc_counts = Counter(pair for *_, links in alignments for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    results = []
    for doc_id, groups, links in alignments:
        serialised = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
        )
        n_best = sum(
            n for pair, n in links.items() if doc_counts[pair] == max_counts[pair[0]]
        )
        digest = hashlib.sha256(serialised.encode()).hexdigest() if groups else ""
        results.append(
            (
                doc_id,
                *sizes,
                n_best,
                sum(n * doc_counts[pair] for pair, n in links.items()),
                digest,
            )
        )
    return Counter(results)


def run_alignment(rows, **options):
    aligned_df = align_tokens(rows, *vocabularies(), **options)
    summary_df = describe_alignments(aligned_df).join(score_links(aligned_df), "row_id")
    return Counter(map(tuple, summary_df.select(*COLUMNS).collect()))


def align_fragments(byte_ranges):
    contexts, starts, ends = zip(*byte_ranges)
    return list(
        aligner().fragments(pa.array(contexts), np.array(starts), np.array(ends))
    )


def serialise_groups(groups):
    columns = (
        [a for a, _ in groups],
        [b for _, b in groups],
        [map(len, group) for group in groups],
    )
    return tuple(
        np.array([value for values in column for value in values], "<u4").tobytes()
        for column in columns
    )


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.randoms())
def test_merging_single_byte_fragments_is_associative(text, random):
    data = b" " + text.encode()
    fragments = [
        Fragment(),
        *align_fragments([(data, start, start + 1) for start in range(len(data))]),
        Fragment(),
    ]
    while len(fragments) > 1:
        index = random.randrange(len(fragments) - 1)
        fragments[index : index + 2] = [fragments[index].then(fragments[index + 1])]
    assert fragments[0].groups() == serialise_groups(compute_reference_groups(text))


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(2, 25))
def test_chunked_tokenization_matches_full_text(text, chunk_bytes):
    fragments = align_fragments(split_byte_ranges(b" " + text.encode(), chunk_bytes))
    assert reduce(Fragment.then, fragments).groups() == serialise_groups(
        compute_reference_groups(text)
    )


def test_byte_ranges_can_split_groups_and_have_bounded_context():
    byte_ranges = split_byte_ranges(
        b" " + generate_text(Random(1), 3000, "bb").encode(), 200
    )
    assert max(len(context) for context, _, _ in byte_ranges) < 450
    assert any(
        fragment.a_suffix or fragment.b_suffix
        for fragment in align_fragments(byte_ranges)
    )


@pytest.mark.parametrize("shape", [{}, {"chunk_bytes": 40, "fan_in": 3}])
def test_edge_cases_match_brute_force_at_any_merge_tree_depth(spark, shape):
    random = Random(2)
    duplicate_text = generate_text(random, 60, "cc")
    rows = [(n, "".join(random.choices(TEXT_PARTS, k=10 * n))) for n in range(12)]
    rows += [
        (20, None),
        (21, " "),
        (22, duplicate_text),
        (22, duplicate_text),
        (None, duplicate_text),
        (23, duplicate_text + "▁" + duplicate_text),
        (24, "▁"),
    ]
    df = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    assert run_alignment(
        with_conflicting_columns(df).withColumnRenamed("row", "row_id"), **shape
    ) == align_brute_force(rows)


def test_very_long_texts_and_groups(spark):
    texts = [
        generate_text(Random(3), 120_000),
        "a" * 200_000,
        "x" + "=" * 100_001,
        "bc" * 50_000,
        "語" * 30_000,
    ]
    expected = align_brute_force(enumerate(texts))
    assert run_alignment(documents(spark, texts)) == expected
    assert max(n_links for _, _, _, _, n_links, *_ in expected) > 10**7


def test_empty_table(spark):
    assert run_alignment(documents(spark, [])) == Counter()


def test_link_counts_use_document_frequency_and_keep_ties(spark):
    texts = ["the the the", "the 2027"]
    counts = link_counts(
        align_tokens(documents(spark, texts), *vocabularies())
    ).collect()
    assert sorted(row.documents for row in counts)[-2:] == [1, 2]
    assert all(row.is_best for row in counts) and len(counts) > len(
        {row.a_id for row in counts}
    )


def test_rejects_vocabulary_without_byte_mapping(spark):
    with pytest.raises(ValueError, match="do not stand for bytes"):
        align_tokens(
            documents(spark, ["a"]),
            Vocabulary.read("word_bpe_49k.json"),
            vocabularies()[1],
        )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        map(tuple, reports.token_alignments(spark, sample_dir).collect())
    ) == align_brute_force(rows)
