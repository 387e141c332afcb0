import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geoterms.llm import packing, reports
from geoterms.llm.encoders import Vocabulary
from geoterms.sources.dataset import load
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def true_ids():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{reports.TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return Vocabulary.read(reports.TOKENIZER).encoder()


def sequence_sizes(pieces):
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


def test_packs_entire_sample_corpus_within_one_sequence_of_lower_bound(
    spark, sample_dir, true_ids
):
    expected = []
    for row in load(spark, sample_dir, "documents").collect():
        token_ids = np.array([*true_ids(row.text), 0], "<u4")
        ends = sorted(range(len(token_ids), 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    pieces = reports.packed_pieces(spark, sample_dir).collect()
    sizes = list(sequence_sizes(pieces))
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) // 2048 + 2


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, true_ids):
    texts = [
        None,
        "",
        "a" + " a" * 14,
        "a" + " a" * 15,
        "x <|endoftext|> y",
        generate_text(Random(1), 20_000),
        *["twice"] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 2, 3, 4, 5, 6, 6])
    )
    pieces_df = packing.tokenize_into_pieces(
        docs_df, Vocabulary.read(reports.TOKENIZER), capacity=16, end_id=9
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    sorted_pieces = packed_df.orderBy("doc_id", "piece").collect()
    for piece in sorted_pieces:
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [
        [*true_ids(text), 9] * texts.count(text) for text in texts[:-1]
    ]
    assert [piece.length for piece in sorted_pieces if piece.doc_id in (2, 3)] == [
        16,
        1,
        16,
    ]
    assert max(sequence_sizes(sorted_pieces)) == 16
    assert collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(5), capacity=16)
    ) == collect_sorted_rows(packed_df)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, []), Vocabulary.read(reports.TOKENIZER), capacity=8, end_id=0
    )
    assert collect_sorted_rows(packing.pack_pieces(pieces_df, capacity=8)) == []
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


@settings(deadline=None, derandomize=True, database=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=9), room=st.integers(0, 60))
def test_best_fit_combination_is_optimal(lengths, room):
    selected = packing.find_best_fit_combination(Counter(lengths), room)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= room
    )


def test_packing_plan_outperforms_best_fit_and_stays_compact_for_large_counts():
    # Greedy best-fit would pair each 11 with an 8, leaving slack that no piece can fill.
    plan = list(
        packing.plan_minimum_slack_packing(
            {11: 10**12, 8: 10**12, 6: 2 * 10**12, 5: 10**12, 4: 10**12}, 20
        )
    )
    assert plan == [(Counter([11, 5, 4]), 10**12), (Counter([8, 6, 6]), 10**12)]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    parts=st.lists(
        st.text(max_size=5)
        | st.sampled_from([" ", "\n", "'s", "  ", "\x1f", "12", "<|endoftext|>"])
    )
)
def test_fast_encoder_matches_reference_tokenizer(encode, true_ids, parts):
    assert encode("".join(parts)).tolist() == true_ids("".join(parts))


def test_encodes_very_long_whitespace_run(encode, true_ids):
    text = "a" + " " * 1_100_000 + "b\n"
    assert encode(text).tolist() == true_ids(text)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_supports_other_vocabulary_formats(name):
    encode = Vocabulary.read(name).encoder()
    assert len(encode("")) == 0 and len(encode("the world")) == 2
