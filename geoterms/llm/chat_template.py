r"""Format canonical turns as ChatML text with a loss mask, and parse them back. Everything runs in the JVM.

Control tokens start with ``<|``. Message text is escaped by adding a backslash wherever ``<`` is followed by zero or
more backslashes and a ``|``, so ``<|`` becomes ``<\|`` and ``<\|`` becomes ``<\\|``. This prevents message text from
opening or closing a turn. Nothing else changes, and removing the added backslash restores the original.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.llm.columns import find_all, let, array_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PAGE_CHARS = 4096


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_chats(
    conversations: DataFrame,
    *,
    trained_role: str = "assistant",
    train_on_end: bool = False,
) -> DataFrame:
    """Render ``turns`` as ChatML, adding the ``formatted`` and ``loss_spans`` columns.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of one escaped ``trained_role``
    message, including its end marker if ``train_on_end`` is set. Roles are URL-encoded. A null role or text is treated
    as empty, an empty ``turns`` array yields an empty string, and null ``turns`` yields nulls. Conversations are never
    truncated and are formatted in linear time. Empty input yields empty output, and existing columns with the output
    names are replaced.
    """

    def prepare_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
        return F.struct(
            header.alias("head"),
            escape(text).alias("body"),
            (role == trained_role).alias("trained"),
        )

    def render_turns(turns: Column) -> Column:
        footer = f"{TURN_END}\n"
        turn_lengths = F.transform(
            turns,
            lambda turn: F.length(turn["head"]) + F.length(turn["body"]) + len(footer),
        )
        offsets = F.array_prepend(array_scan(turn_lengths, F.lit(0), operator.add), 0)

        def build_loss_span(turn: Column, offset: Column) -> Column:
            length = F.length(turn["body"]) + (len(TURN_END) if train_on_end else 0)
            span = F.struct(
                (offset + F.length(turn["head"])).alias("start"), length.alias("length")
            )
            return F.when(turn["trained"], span)

        text = F.array_join(
            F.transform(
                turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit(footer))
            ),
            "",
        )
        return F.struct(
            text.alias("formatted"),
            F.array_compact(F.zip_with(turns, offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )

    result = F.inline_outer(
        F.array(let(F.transform("turns", prepare_turn), render_turns))
    )
    return conversations.drop("formatted", "loss_spans").select("*", result)


def audit_chats(chats: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute sizes and checksums per ``conv_id`` using only the output of :func:`format_chats`.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers all text in
    the loss spans. Compare them with the source to verify that no turn was dropped, injected or trained on by mistake.
    """
    formatted = F.col("formatted")
    parsed_cols = {
        "turns": parse_turns(formatted),
        "trained": extract_loss_text(formatted, F.col("loss_spans")),
    }
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chats.withColumns(parsed_cols).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        *passthrough_cols,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse text produced by :func:`format_chats` back into turns."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        body = F.substr(
            segment,
            F.length(role) + 2,
            F.length(segment) - F.length(role) - len(TURN_END) - 2,
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_START}\E"), lambda _, index: index > 0),
        parse_turn,
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text of all spans."""

    # Seeking to a code point requires a linear scan, so split long texts into fixed-size pages first.
    def read_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span["start"] / _PAGE_CHARS).cast("int")
        page_text = F.array_join(
            F.slice(
                pages,
                first_page + 1,
                F.floor(span["length"] / _PAGE_CHARS).cast("int") + 2,
            ),
            "",
        )
        return unescape(
            F.substr(page_text, span["start"] % _PAGE_CHARS + 1, span["length"])
        )

    pages = find_all(formatted, f"(?s).{{1,{_PAGE_CHARS}}}+")
    return let(
        pages,
        lambda pages: F.array_join(
            F.transform(spans, lambda span: read_span(pages, span)), ""
        ),
    )
