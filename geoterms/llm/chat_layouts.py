"""Normalize JSON records with different layouts into a canonical conversation schema.

A record's fingerprint is the hash of its nested field paths. A table's few distinct fingerprints are matched against
declarative layouts, and each record is then converted to canonical turns using the layout matched to its fingerprint.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.operators.joins import lookup_join
from geoterms.session import materialize

TURNS_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _get_variant_field(record: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(record, f"$.{path}", data_type)


@dataclass(frozen=True)
class Turn:
    """A layout step that extracts one turn with a fixed role from the text at ``path``.

    Any text at ``extra`` is appended after a blank line. An ``optional`` turn is omitted if its text is null or missing.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path)
        full_text = (
            F.concat_ws(
                "\n\n",
                text,
                F.nullif(_get_variant_field(record, self.extra), F.lit("")),
            )
            if self.extra
            else text
        )
        is_omitted = text.isNull() & F.lit(self.optional)
        return F.when(is_omitted, F.array()).otherwise(
            F.array(_make_turn(F.lit(self.role), full_text))
        )


@dataclass(frozen=True)
class TurnList:
    """A layout step that extracts one turn per element of the array at ``path``, mapping roles through ``aliases``.

    If ``part`` is set and the ``text`` field is an array, the ``part`` fields of its elements are concatenated.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    part: str | None = None

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.part:
                parts = F.transform(
                    _get_variant_field(message, self.text, "array<variant>"),
                    lambda part: _get_variant_field(part, self.part),
                )
                text = F.coalesce(F.array_join(parts, ""), text)
            return _make_turn(
                F.coalesce(
                    *(F.when(role == old, new) for old, new in self.aliases.items()),
                    role,
                ),
                text,
            )

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), message_to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record layout, defined by the ordered steps that extract its conversation turns."""

    name: str
    steps: Sequence[Turn | TurnList]

    def required_paths(self) -> list[str]:
        return [path for step in self.steps for path in step.required_paths()]


_SYSTEM_TURN = Turn("system", "system", optional=True)
# Common layouts in public instruction datasets. A record uses the first layout whose required paths are all present.
LAYOUTS = (
    Layout(
        "messages", [_SYSTEM_TURN, TurnList("messages", "role", "content", part="text")]
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", extra="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", extra="context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "nested_answer",
        [_SYSTEM_TURN, Turn("user", "question.text"), Turn("assistant", "answer.text")],
    ),
    Layout(
        "answer", [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")]
    ),
)


def build_layout_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` of the JSON in ``record`` with its ``paths``, ``records`` count and ``layout``.

    Paths are extracted to the maximum depth any layout requires. Rows with a null layout show what a new layout would
    need to cover.
    """
    fingerprint_counts = (
        _with_fingerprint(records.select("record"), layouts)
        .groupBy("fingerprint", "paths")
        .count()
    )
    layout_matches = (
        F.when(
            F.size(F.array_except(F.lit(layout.required_paths()), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    )
    return fingerprint_counts.select(
        "fingerprint",
        "paths",
        F.col("count").alias("records"),
        F.coalesce(*layout_matches).alias("layout"),
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for each (``conv_id``, ``record``) row.

    A null role or text becomes an empty string. Records that are null, are invalid JSON or match no layout are kept
    with a null layout and null turns. Rows are converted independently, so null and duplicate ids are safe.
    ``records`` is scanned twice.
    """
    catalog = materialize(
        build_layout_catalog(records, layouts).select("fingerprint", "layout")
    )
    parsed_records = _with_fingerprint(
        records.select("conv_id", "record"), layouts
    ).select("conv_id", "fingerprint", "parsed")
    turn_exprs = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(step.turns(F.col("parsed")) for step in layout.steps)),
        )
        for layout in layouts
    )
    return lookup_join(parsed_records, catalog, "fingerprint", "left").select(
        "conv_id",
        "fingerprint",
        "layout",
        F.coalesce(*turn_exprs).cast(TURNS_TYPE).alias("turns"),
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into one ``turns`` array per ``conv_id``.

    Turns are sorted by number (nulls last), then by role and text. Duplicates are kept, and a null role or text becomes
    an empty string. Each row with a null ``conv_id`` becomes its own single-turn conversation.
    """
    turn = _make_turn(F.col("role").cast("string"), F.col("text").cast("string"))
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", turn.alias("content"))
    grouped = df.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
    conversations = grouped.agg(
        F.sort_array(F.collect_list(sortable_turn))["content"].alias("turns")
    )
    return conversations.union(
        df.filter(F.col("conv_id").isNull()).select("conv_id", F.array(turn))
    )


def _with_fingerprint(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    depth = max(
        1 + path.count(".") + path.count("[]")
        for layout in layouts
        for path in layout.required_paths()
    )
    raw_paths = _extract_nested_paths(F.col("parsed"), F.lit(""), depth)
    paths = F.array_sort(
        F.transform(raw_paths, lambda path: F.regexp_replace(path, r"^\.", ""))
    )
    parsed_records = records.withColumn(
        "parsed", F.try_parse_json(F.col("record").cast("string"))
    )
    return parsed_records.withColumn("paths", paths).withColumn(
        "fingerprint", F.xxhash64("paths")
    )


def _extract_nested_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the distinct nested paths in a variant, up to ``depth`` levels deep."""

    def make_child(suffix: Column, value: Column) -> Column:
        return F.struct(F.concat(path, suffix).alias("path"), value.alias("value"))

    def collect_paths(child: Column) -> Column:
        child_path = F.array(child["path"])
        return (
            F.concat(
                child_path,
                _extract_nested_paths(child["value"], child["path"], depth - 1),
            )
            if depth > 1
            else child_path
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    children = F.coalesce(
        F.transform(
            fields,
            lambda entry: make_child(
                F.concat(F.lit("."), entry["key"]), entry["value"]
            ),
        ),
        F.transform(
            F.try_variant_get(value, "$", "array<variant>"),
            lambda element: make_child(F.lit("[]"), element),
        ),
        F.array(),
    )
    return F.array_distinct(F.flatten(F.transform(children, collect_paths)))
