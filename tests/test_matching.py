import unicodedata

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from geoterms.functions.patterns import EFFORT_CONFIG_KEY
from geoterms.operators import matching
from geoterms.operators.searches import compute_search_totals
from geoterms.session import session_settings
from tests.builders import make_df, post, make_posts_df, search, make_terms_df
from tests.compare import collect_sorted_rows

SUBSTRING = {"match_type": "substring"}
REGEX = {"regex": True}

# Each case is (text, hashtags, search word, options, (expected text hits, expected hashtag hits)).
CASES = {
    "case and punctuation": (
        "#Boulder boulder's boulders",
        ["Boulder", "BOULDER"],
        "Boulder",
        {},
        (2, 2),
    ),
    "once per token": ("banana bandana", ["Banana"], "an", SUBSTRING, (2, 1)),
    "every match in text, once per tag": (
        "banana bandana",
        ["Banana"],
        "AN",
        REGEX,
        (4, 1),
    ),
    "matches do not overlap": ("aaaaa", [], "aa", REGEX, (2, 0)),
    "compatibility forms in posts": (
        "\uff26\uff2c\uff2f\uff2f\uff24 \ufb02ood",
        ["\ufb02ood"],
        "flood",
        {},
        (2, 1),
    ),
    "compatibility forms in the word": ("flood", [], "\ufb02ood", {}, (1, 0)),
    "compatibility forms in a pattern": ("floods", [], "\ufb02oods?", REGEX, (1, 0)),
    "accents compose and stay": (
        "cafe\u0301 caf\u00e9 cafe",
        [],
        "caf\u00e9",
        {},
        (2, 0),
    ),
    "patterns ignore case beyond ASCII": ("caf\u00e9", [], "CAF\u00c9", REGEX, (1, 0)),
    "a word is lower-cased as the text is": (
        "\u03911\u03a3",
        ["\u03911\u03a3"],
        "\u03911\u03a3",
        {},
        (1, 1),
    ),
    "tags are not split": ("co_flood", ["co_flood"], "co_flood", {}, (0, 1)),
    "tags are not trimmed": ("", [" flood"], "flood", {}, (0, 0)),
    "a phrase is no token": ("New York", [], "new york", {}, (0, 0)),
    "a pattern spans tokens": ("New York", [], "new york", REGEX, (1, 0)),
    "the empty word is in everything": ("a b c", ["x", None], "", SUBSTRING, (3, 2)),
    "an unknown match type is exact": (
        "flood floods",
        [],
        "flood",
        {"match_type": "Substring"},
        (1, 0),
    ),
    "regex overrides the match type": ("banana", [], "an", SUBSTRING | REGEX, (2, 0)),
    "a substring is no pattern": ("flood", [], "fl.od", SUBSTRING, (0, 0)),
    "upper-case classes keep their meaning": ("ab1", [], r"\D", REGEX, (2, 0)),
    "patterns are Java's": ("floods flood", [], r"\p{L}++(?<!s)", REGEX, (1, 0)),
    "hashtags can be switched off": (
        "flood",
        ["flood"],
        "flood",
        {"include_hashtags": False},
        (1, 0),
    ),
    "nulls count nothing": (None, None, "flood", {}, (0, 0)),
    "null text has not even an empty match": (None, None, "x*", REGEX, (0, 0)),
    "null text is not the word null": (None, [None], "null", {}, (0, 0)),
}


@pytest.mark.parametrize(
    "text, tags, word, options, expected", CASES.values(), ids=CASES
)
def test_counts_text_and_hashtag_hits(spark, text, tags, word, options, expected):
    hits_df = matching.with_hits(
        make_posts_df(spark, [post(text, tags=tags)]), word, **options
    )
    assert collect_sorted_rows(hits_df.select("text_hits", "tag_hits", "hits")) == [
        (*expected, sum(expected))
    ]


def test_saved_search_totals_match_individual_searches(spark):
    cases = list(enumerate(CASES.values(), 1))
    posts = make_posts_df(
        spark, [post(text, tags=tags, at=n) for n, (text, tags, *_) in cases]
    )
    searches = make_df(
        spark,
        "searches",
        [
            search(word, start_s=n, end_s=n, **options)
            for n, (*_, word, options, _) in cases
        ],
    )
    assert collect_sorted_rows(compute_search_totals(posts, searches)) == [
        (n, sum(hits), int(any(hits))) for n, (*_, hits) in cases
    ]


def test_invalid_regex_warns_and_returns_zero_hits(spark):
    with pytest.warns(UserWarning, match="not a valid regular expression"):
        hits_df = matching.with_hits(
            make_posts_df(spark, [post("a(b", tags=["("])]), "(", regex=True
        )
    assert collect_sorted_rows(hits_df.select("hits")) == [(0,)]


def test_regex_stack_overflow_on_one_value_does_not_affect_others(spark):
    posts = make_posts_df(
        spark,
        [
            post("ab " * 50_000, tags=["x"]),
            post("ab", tags=["ab " * 50_000]),
            post("ab"),
        ],
    )
    hits_df = matching.with_hits(posts, r"(.|\s)+", regex=True)
    assert collect_sorted_rows(hits_df.select("record_id", "hits", "unmatchable")) == [
        (1, 1, True),
        (2, 1, True),
        (3, 1, False),
    ]


def test_expensive_regexes_complete_on_long_posts_unless_effort_limit_is_lowered(spark):
    posts = make_posts_df(
        spark, [post("dry " * 2_000 + "\nrain rain"), post("rain rain")]
    )
    alternation = "|".join([*(f"word{n}" for n in range(1_000)), "rain rain"])
    for pattern in ".*rain.*", alternation, r"\b(r\w+) \1\b", "(?<=n )(ra|in)+":
        assert (
            collect_sorted_rows(
                matching.with_hits(posts, pattern, regex=True).select("hits", "failure")
            )
            == [(1, None)] * 2
        )
    with session_settings(spark, {EFFORT_CONFIG_KEY: "0.1"}):
        hits_df = matching.with_hits(posts, ".*rain.*", regex=True)
    assert collect_sorted_rows(hits_df.select("hits", "failure")) == [
        (0, "pattern_too_slow"),
        (1, None),
    ]


@pytest.mark.parametrize("pattern", ["(a?|b?)" * 50 + "x", "(|)" * 50 + "(?!)"])
def test_zero_width_catastrophic_backtracking_is_aborted(spark, pattern):
    hits_df = matching.with_hits(
        make_posts_df(spark, [post(""), post(None, tags=[None]), post("é")]),
        pattern,
        regex=True,
    )
    assert (
        collect_sorted_rows(hits_df.select("hits", "failure"))
        == [(0, "pattern_too_slow")] * 3
    )


def test_long_text_is_matched_without_truncation(spark):
    posts = make_posts_df(
        spark, [post(" ".join(f"w{n}" for n in range(50_000)) + " flood")]
    )
    assert collect_sorted_rows(matching.with_hits(posts, "flood").select("hits")) == [
        (1,)
    ]
    assert collect_sorted_rows(
        matching.count_term_hits(posts, make_terms_df(spark, "flood"))
    ) == [(1, 1, 0, 1)]
    assert matching.count_words(matching.with_words(posts)).count() == 50_001


# Use characters whose category is unchanged since Unicode 3.2, so Python and the JVM agree on them.
# Exclude capital sigma: the two detect word endings differently when lower-casing it.
STABLE_CHARACTERS = st.characters(
    max_codepoint=0xFFFF, exclude_categories=["Cs"]
).filter(
    lambda c: unicodedata.ucd_3_2_0.category(c) == unicodedata.category(c) != "Cn"
    and "\u03a3" not in unicodedata.normalize("NFKC", c)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text(STABLE_CHARACTERS, max_size=12), min_size=10, max_size=20)
)
def test_tokenization_matches_python_reference(spark, texts):
    texts = [
        *texts,
        "\u0130STANBUL",
        "\u039f\u0394\u039f\u03a3",
        "\u1100\u1161",
        "\uff76\uff9e",
        "x\u00b2 \u2103",
    ]
    normalized = [unicodedata.normalize("NFKC", text).lower() for text in texts]
    expected = [
        (n, text, tuple(regex.findall(r"[\p{L}\p{N}]+", text)), (text,))
        for n, text in enumerate(normalized, 1)
    ]
    assert (
        collect_sorted_rows(
            matching.tokenize_posts(
                make_posts_df(spark, [post(text, tags=[text]) for text in texts])
            )
        )
        == expected
    )


def test_terms_with_same_normalized_form_are_counted_separately_and_null_tags_never_match(
    spark,
):
    posts = make_posts_df(spark, [post("Flood flood", tags=["FLOOD", None, ""])])
    hits_df = matching.count_term_hits(
        posts, make_terms_df(spark, "flood", "\ufb02ood", "", "absent")
    )
    assert collect_sorted_rows(hits_df) == [(1, 2, 1, 3), (2, 2, 1, 3), (3, 0, 1, 1)]
