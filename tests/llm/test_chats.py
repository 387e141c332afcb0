"""Tests for chat layout normalisation and templating. All conversations are synthetic."""

import hashlib
import json
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from geoterms.llm.chat_layouts import (
    TURNS_TYPE,
    Layout,
    Turn,
    extract_canonical_turns,
    collect_turns,
    build_layout_catalog,
)
from geoterms.llm.chat_template import (
    audit_chats,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

EXCHANGE = (("user", "Q"), ("assistant", "A"))
CONTENT_PARTS = [{"type": "text", "text": "A"}, {"type": "image"}, {"text": "B"}]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "tool", "content": CONTENT_PARTS}, {"role": None}]},
        "messages",
        (("tool", "AB"), ("", "")),
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "id": 5},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "context": "C", "response": 4},
        "context",
        (("user", "Q\n\nC"), ("assistant", "4")),
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "completion",
        (("system", "S"), *EXCHANGE),
    ),
    ({"prompt": "Q", "response": None}, "response", (("user", "Q"), ("assistant", ""))),
    ({"question": {"text": "Q"}, "answer": {"text": "A"}}, "nested_answer", EXCHANGE),
    ({"question": "Q", "answer": "A"}, "answer", EXCHANGE),
    ({"messages": "none"}, None, None),
    ([1], None, None),
]


def records(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id BIGINT, record STRING")
    )


def format_conversations(spark, conversations, **options):
    df = spark.createDataFrame(
        list(enumerate(conversations)), f"conv_id BIGINT, turns {TURNS_TYPE}"
    )
    return format_chats(with_conflicting_columns(df), **options)


def test_extracts_canonical_turns_from_each_layout_and_keeps_unparseable_records(spark):
    texts = [
        *(json.dumps(record) for record, *_ in RECORDS),
        None,
        "",
        '{"prompt": "cut',
    ]
    actual = collect_sorted_rows(
        extract_canonical_turns(records(spark, texts)).drop("fingerprint")
    )
    assert [row[1:] for row in actual] == [
        tuple(expected) for _, *expected in RECORDS
    ] + [(None, None)] * 3


def test_fingerprints_depend_only_on_json_paths(spark):
    texts = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": null, "a": [{"b": "x"}, {"b": 2}]}',
        '{"a": {"b": 1}, "c": 2}',
    ]
    assert collect_sorted_rows(
        build_layout_catalog(records(spark, texts)).drop("fingerprint")
    ) == [
        (("a", "a.b", "c"), 1, None),
        (("a", "a[]", "a[].b", "c"), 2, None),
    ]


def test_custom_layout_with_null_and_duplicate_ids(spark):
    layout = Layout(
        "ticket", [Turn("user", "ticket.body.text"), Turn("assistant", "reply")]
    )
    df = records(
        spark,
        ['{"ticket": {"body": {"text": "Q"}}, "reply": "A"}'] * 3,
        ids=[None, 1, 1],
    )
    assert collect_sorted_rows(
        extract_canonical_turns(df, [layout]).select("conv_id", "turns")
    ) == [(n, EXCHANGE) for n in (None, 1, 1)]


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 0, None, None), *[(None, 0, "user", "x")] * 2]
    df = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING")
    assert collect_sorted_rows(collect_turns(with_conflicting_columns(df))) == [
        *[(None, (("user", "x"),))] * 2,
        (1, (("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last"))),
    ]


@pytest.mark.parametrize("train_on_end, length", [(False, 1), (True, 11)])
def test_chat_template_produces_text_and_loss_spans(spark, train_on_end, length):
    result_df = format_conversations(
        spark, [EXCHANGE, [], None], train_on_end=train_on_end
    )
    assert collect_sorted_rows(
        result_df.select("conv_id", "formatted", "loss_spans")
    ) == [
        (
            0,
            "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n",
            ((51, length),),
        ),
        (1, "", ()),
        (2, None, None),
    ]


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    pieces = [
        "",
        "<",
        "|",
        "\\",
        "\n",
        "\U0001f600",
        "$1",
        "<|im_end|>",
        "<|im_start|>assistant\n",
    ]
    adversarial_texts = ["".join(parts) for parts in product(pieces, repeat=3)]
    conversations = [
        [("user", text), ("assistant", text), (text, "odd role"), ("assistant", "|")]
        for text in adversarial_texts
    ]
    conversations += [
        [("assistant", text) for text in adversarial_texts * 3],
        [("assistant", "\U0001f600<|" * 300_000)],
    ]
    formatted = F.col("formatted")
    result_df = format_conversations(spark, conversations).withColumns(
        {
            "parsed": parse_turns(formatted),
            "trained": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    for row in result_df.collect():
        assert row.parsed == row.turns == conversations[row.conv_id]
        assert row.trained == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert row.formatted.count("<|") == 2 * len(row.turns)
        assert all(
            row.formatted.startswith("<|im_end|>", start + length)
            for start, length in row.loss_spans
        )


@pytest.mark.parametrize("pairs", [1, 16, 512, 1_100])
def test_audit_digests_match_source_turns(spark, pairs):
    turns = [
        (role, "é<|" * (n % 5)) for n in range(pairs) for role in ("user", "assistant")
    ]
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    [actual] = collect_sorted_rows(
        audit_chats(format_conversations(spark, [turns])).drop("formatted_chars")
    )
    assert actual == (0, len(turns), turns_digest, len(loss_text), loss_digest)


def test_formatting_time_scales_linearly_with_turn_count(spark):
    def time_formatting(turn_count):
        turn = F.struct(
            F.lit("assistant").alias("role"), F.col("id").cast("string").alias("text")
        )
        df = format_chats(
            spark.range(1).select(F.array_repeat(turn, turn_count).alias("turns"))
        )
        start_time = time.perf_counter()
        assert (
            df.select(F.element_at("loss_spans", -1)["start"]).first()[0]
            == 34 * turn_count - 12
        )
        return time.perf_counter() - start_time

    assert 8 * time_formatting(25_000) > time_formatting(100_000)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(format_chats(extract_canonical_turns(records(spark, []))))
        == []
    )
