"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from geoterms.llm import reports
from geoterms.llm.decontamination import flag_contamination
from geoterms.operators.joins import BROADCAST_LIMIT_SETTING
from geoterms.session import session_settings
from geoterms.sources.dataset import load
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.work import measured

QUESTION_TEMPLATE = "{} buys {} {} of flour and gives {} {} of it to {}. How much of the flour does {} still have afterwards?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", 12, "kg", 5, "kg", "Bob", "Alice")
PASSAGE = "the große river rises in the hills and winds through wet meadows before it meets the grey sea at last"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "why do cats purr loudly"),
    (4, "yes"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [
    (None, "an item that has no id at all"),
    (7, "sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
]
NUMERIC_TEXT = "Oslo 12 km Bergen 30 km Narvik 45 km Bodo 7 km Alta 9 km"
BENCHMARK_ITEMS += [
    (8, "What is the capital of France?"),
    (9, f"which of these roads is the longest one: {NUMERIC_TEXT}"),
]
BENCHMARK_ITEMS += [(10, "name three rivers"), (11, "?=")]
CLEAN = (False, (), False)
VERBATIM = (True, (1,), False)
CHANGED = (True, (1,), True)

CASES = {
    "verbatim": (f"so it begins. {ORIGINAL_QUESTION} and ends", VERBATIM),
    "upper case": (ORIGINAL_QUESTION.upper(), VERBATIM),
    "lower case without punctuation": (
        re.sub(r"\W+", "\n", ORIGINAL_QUESTION.lower()),
        VERBATIM,
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Maria", "3.5", "pounds", "two", "pounds", "Chen", "Maria"
        ),
        CHANGED,
    ),
    "inconsistent values": (
        QUESTION_TEMPLATE.format("Maria", 3, "pounds", 2, "liters", "Chen", "Omar"),
        CLEAN,
    ),
    "same subject": (
        "Alice buys 12 kg of sugar and bakes 5 cakes. How much does Bob still have?",
        CLEAN,
    ),
    "title case": (PASSAGE.title(), (True, (2,), False)),
    "sharp s in upper case": (
        " ".join(PASSAGE.upper().split()[:13]),
        (True, (2,), False),
    ),
    "word put in": (PASSAGE.replace("through", "through all"), (True, (2,), False)),
    "short overlap": (" ".join(PASSAGE.split()[:12]), CLEAN),
    "two items": (f"{PASSAGE} {ORIGINAL_QUESTION}", (True, (1, 2), False)),
    "short item": ("tell me why do cats purr loudly now", (True, (3,), False)),
    "very short item as a text": ("yes", (True, (4,), False)),
    "very short item as a line": (
        "a quiz\r\n Name three rivers!\nand more",
        (True, (10,), False),
    ),
    "very short item over lines": ("name three\nrivers", (True, (10,), False)),
    "very short item within a line": ("yes, do name three rivers", CLEAN),
    "item without tokens": ("so\n ?= \n", (True, (11,), False)),
    "long numbers": (
        QUESTION_TEMPLATE.format(
            "Al", "twenty-five", "g", "two hundred and one", "g", "Bo", "Al"
        ),
        CHANGED,
    ),
    "names of several words": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "2 million", "g", 5, "g", "Jean-Luc", "Mary Ann"
        ),
        CHANGED,
    ),
    "other name before capitals": (
        "What is the capital of Spain? A) Paris B) Rome",
        (True, (8,), True),
    ),
    "unchanged end in title case": (
        QUESTION_TEMPLATE.format("Alice", 7, "kg", 2, "kg", "Bob", "Alice").title(),
        VERBATIM,
    ),
    "item without id": ("an item that has no id at all", (True, (None,), False)),
    "table of figures": ("sum " + " ".join(map(str, range(100, 400))), CLEAN),
    "short item before capitals": (
        "What is the capital of France? A) Paris B) Rome",
        (True, (8,), False),
    ),
    "verbatim passage of slots": (
        f"we drove {NUMERIC_TEXT} in all",
        (True, (9,), False),
    ),
    "other passage of slots": (re.sub(r"\d+", "88", NUMERIC_TEXT), CLEAN),
    "end of a long text": (
        f"{generate_text(Random(1), 200_000)} {ORIGINAL_QUESTION}",
        VERBATIM,
    ),
    "null": (None, CLEAN),
    "empty": ("", CLEAN),
}


def collect_contamination_flags(spark, texts, items=BENCHMARK_ITEMS, **options):
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, "item_id BIGINT, text STRING")
    ).coalesce(1)
    flagged_df = flag_contamination(
        with_conflicting_columns(documents(spark, texts, **options)), benchmark_df
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            flagged_df.select("doc_id", "contaminated", "item_ids", "reparameterised")
        )
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    return dict(
        zip(
            CASES,
            collect_contamination_flags(spark, [text for text, _ in CASES.values()]),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags(verdicts, case):
    assert verdicts[case] == CASES[case][1]


def test_null_and_duplicate_ids_with_benchmark_too_large_to_broadcast(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert collect_contamination_flags(
            spark, [ORIGINAL_QUESTION, "clean", ORIGINAL_QUESTION], ids=[None, 1, 1]
        ) == [VERBATIM, CLEAN, VERBATIM]


PLACEHOLDER_VALUES = {
    "<name>": ["Alice", "Bob", "Mary Ann", "Jean-Luc Picard"],
    "<number>": ["7", "3.5", "twenty-five", "one hundred and two", "4 million"],
    "<unit>": ["kg", "miles", "$"],
}


def holds(document, item):
    """Check whether a document contains a benchmark item by comparing 8-grams at every offset.

    Both arguments are lists of (template token, literal value) pairs.
    """
    valid_starts = [
        start
        for start in range(len(item) - 7)
        if sum(token in PLACEHOLDER_VALUES for token, _ in item[start : start + 8]) <= 4
    ]
    matches_by_offset = defaultdict(set)
    covered = set()
    for item_start, doc_start in product(valid_starts, range(len(document) - 7)):
        if all(item[item_start + i][0] == document[doc_start + i][0] for i in range(8)):
            matches_by_offset[doc_start - item_start].update(
                range(item_start, item_start + 8)
            )
    for offset, positions in matches_by_offset.items():
        bindings = [
            (item[pos][1], document[pos + offset][1])
            for pos in positions
            if item[pos][0] in PLACEHOLDER_VALUES
        ]
        n_conflicts = len(set(bindings)) - len(dict(bindings))
        n_changed = sum(old != new for old, new in bindings)
        if (
            len(bindings) - n_conflicts >= 0.8 * len(bindings)
            and len(positions) - n_changed >= 4
        ):
            covered |= positions
    return len(covered) >= 13


def test_random_reparameterisations_match_reference_implementation(spark):
    random = Random(2)

    def generate_question():
        template = [
            token
            for _ in range(7)
            for token in (
                *words(random, random.randint(1, 3)),
                random.choice([*PLACEHOLDER_VALUES]),
            )
        ]
        return [
            (token, random.choice(PLACEHOLDER_VALUES.get(token, [token])[:2]))
            for token in template
        ]

    def generate_variant(item):
        substitutions = {
            value: random.choice(PLACEHOLDER_VALUES.get(token, [value]))
            for token, value in item
        }
        inconsistent = random.random() < 0.4
        parts = [
            (
                token,
                (
                    random.choice(PLACEHOLDER_VALUES.get(token, [old]))
                    if inconsistent
                    else substitutions[old]
                ),
            )
            for token, old in item
        ]
        if random.random() < 0.4:
            parts.insert(random.randrange(len(parts)), ("also", "also"))
        return (
            generate_question()[:3]
            + [("so", "so")]
            + random.choice([parts, parts, item])[random.randrange(10) :]
        )

    def render(parts):
        return " ".join(value for _, value in parts)

    def to_literal_tokens(parts):
        return [
            (token, token)
            for token in re.findall(r"[a-z]+|[\d.]+|\$", render(parts).lower())
        ]

    def is_match(item, text):
        item_with_literal_names = [
            token
            for part in item
            for token in (to_literal_tokens([part]) if part[0] == "<name>" else [part])
        ]
        return (
            holds(text, item)
            or holds(text, item_with_literal_names)
            or holds(to_literal_tokens(text), to_literal_tokens(item))
        )

    items = [generate_question() for _ in range(12)]
    texts = [generate_variant(random.choice(items)) for _ in range(200)]
    expected = [
        tuple(n for n, item in enumerate(items) if is_match(item, text))
        for text in texts
    ]
    assert 50 < sum(map(bool, expected)) < 170
    assert [
        ids
        for _, ids, _ in collect_contamination_flags(
            spark, map(render, texts), list(enumerate(map(render, items)))
        )
    ] == expected


def test_shared_boilerplate_does_not_cause_join_explosion(spark):
    random = Random(3)
    prefix = "which of the following statements is most likely true"
    suffix = "answer with the letter of the right option only"
    items = [
        (
            n,
            f"{prefix} {''.join(words(random, 2, 'bb'))}q {generate_text(random, 8)} {suffix}",
        )
        for n in range(400)
    ]
    texts = [
        f"{boilerplate} {generate_text(random, 9, 'cc')}"
        for boilerplate in [prefix, suffix] * 400
    ]
    texts.append(" ".join(items[5][1].split()[:13]))
    with measured(spark) as metrics:
        assert collect_contamination_flags(spark, texts, items) == [CLEAN] * 800 + [
            (True, (5,), False)
        ]
    assert metrics["shuffled"] < len(items) * len(texts) / 5


def test_empty_tables(spark):
    assert collect_contamination_flags(spark, []) == []
    assert collect_contamination_flags(spark, [ORIGINAL_QUESTION], items=[]) == [CLEAN]


def test_report_matches_substring_search_on_sample_data(spark, sample_dir):
    def load_normalised_texts(table_name):
        rows = load(spark, sample_dir, table_name).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.upper()))) for row in rows
        ]

    items = load_normalised_texts("benchmark")
    expected = [
        (doc_id, tuple(item_id for item_id, item_text in items if item_text in text))
        for doc_id, text in load_normalised_texts("documents")
    ]
    assert collect_sorted_rows(
        reports.contaminated_documents(spark, sample_dir).select("doc_id", "item_ids")
    ) == sorted(expected)
