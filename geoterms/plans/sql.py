"""SQL fragments shared by the DuckDB reference queries that validate the reports.

The queries favour readability over performance and share no code with the Spark implementation. They expect each table
in the data directory to be registered as a view of the same name, and return timezone-naive UTC timestamps.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

# DuckDB supports NFC but not NFKC, so characters in these ranges are first mapped to their NFKC forms: Latin-1,
# punctuation, letter-like symbols, the ideographic space, ligatures, full- and half-width forms, and mathematical bold.
_COMPATIBILITY_BLOCKS = (
    (0x00A0, 0x00A0),
    (0x00B2, 0x00B3),
    (0x2000, 0x200A),
    (0x2026, 0x2026),
    (0x2103, 0x2103),
    (0x3000, 0x3000),
    (0xFB00, 0xFB04),
    (0xFF01, 0xFF9F),
    (0x1D400, 0x1D433),
)


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def normalized(expr: str) -> str:
    """Return SQL that applies NFKC normalisation and lowercasing."""
    chars = (
        chr(code_point)
        for first, last in _COMPATIBILITY_BLOCKS
        for code_point in range(first, last + 1)
    )
    nfkc_forms = {char: unicodedata.normalize("NFKC", char) for char in chars}
    single_char_forms = {
        char: form for char, form in nfkc_forms.items() if len(form) == 1
    }
    for char in sorted(nfkc_forms.keys() - single_char_forms.keys()):
        expr = f"replace({expr}, {_literal(char)}, {_literal(nfkc_forms[char])})"
    from_chars = _literal("".join(single_char_forms))
    to_chars = _literal("".join(single_char_forms.values()))
    return f"lower(nfc_normalize(translate({expr}, {from_chars}, {to_chars})))"


def distance(lon1: object, lat1: object, lon2: object, lat2: object) -> str:
    """Return SQL for the haversine distance between two points, in metres."""
    return f"""(2 * 6378100 * asin(sqrt(least(1, pow(sin(radians({lat2} - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - ({lon1})) / 2), 2)))))"""


def in_circle(circle: Mapping[str, float]) -> str:
    return f"lon IS NOT NULL AND {distance(circle['lon'], circle['lat'], 'lon', 'lat')} <= {circle['radius_m']}"


def in_interval(interval: Mapping[str, int]) -> str:
    return f"epoch_us(ts) BETWEEN {interval['start']}000000 AND {interval['end']}000000"


def count(list_expr: str, condition: str) -> str:
    """Return SQL that counts the list elements ``x`` satisfying a condition."""
    return f"len(list_filter({list_expr}, lambda x: {condition}))"


def hits(word: str) -> str:
    return count("tokens || tags", f"x = '{word}'")


def total(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def day(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%d')"


def place(coords: str, *, latitude_first: bool = False) -> str:
    """Return SQL that converts a coordinate list to ``[lon, lat]``, or null if it is invalid."""
    lon, lat = (
        (f"{coords}[2]", f"{coords}[1]")
        if latitude_first
        else (f"{coords}[1]", f"{coords}[2]")
    )
    return f"CASE WHEN abs({lon}) <= 180 AND abs({lat}) <= 90 THEN [{lon}, {lat}] END"


def stored_location_or(fallback: str) -> str:
    """Return SQL for the stored coordinates without validating them, or ``fallback`` if the location is null."""
    return f"CASE WHEN location IS NULL THEN {fallback} ELSE location.coordinates END"


def _epoch(raw_expr: str, units_per_second: int, micros_template: str) -> str:
    epoch_expr = f"TRY_CAST({raw_expr} AS BIGINT)"
    return f"""CASE WHEN regexp_full_match({raw_expr}, '[+-]?[0-9]+')
        AND {epoch_expr} >= -62135596800 * {units_per_second} AND {epoch_expr} < 253402300800 * {units_per_second}
        THEN make_timestamp({micros_template.format(epoch_expr)}) END"""


MILLIS = _epoch("timestamp_ms", 1000, "{} * 1000")
MILLIS_TRUNCATED = _epoch("timestamp_ms", 1000, "{} // 1000 * 1000000")
SECONDS_OR_ISO = f"""coalesce({_epoch('"timestamp"', 1, "{} * 1000000")},
    CASE WHEN regexp_full_match("timestamp", '[0-9-]{{10}}T[0-9:.]+') THEN TRY_CAST("timestamp" AS TIMESTAMP)
         WHEN regexp_matches("timestamp", '^[0-9-]{{10}}T') THEN {utc('TRY_CAST("timestamp" AS TIMESTAMPTZ)')} END)"""
CREATED_AT = utc("try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')")

LOCATION = place("location.coordinates")
COORDINATES = place("coordinates.coordinates")
GEO = place("geo.coordinates", latitude_first=True)
HASHTAGS = (
    "coalesce(list_transform(entities.hashtags, lambda h: coalesce(h.text, '')), [])"
)


def _with_search_columns(source: str, timestamp_expr: str, point_expr: str) -> str:
    return rf"""(
    SELECT *, {day("ts")} AS day, point[1] AS lon, point[2] AS lat,
        tokens || list_filter(tags, lambda x: x <> '') AS words
    FROM (
        SELECT *, regexp_extract_all(coalesce(norm, ''), '[\p{{L}}\p{{N}}]+') AS tokens
        FROM (
            SELECT *, {timestamp_expr} AS ts, {point_expr} AS point, {normalized("text")} AS norm,
                list_transform({HASHTAGS}, lambda t: {normalized("t")}) AS tags
            FROM {source})))"""


_FEED_FIELDS = """{"id": "BIGINT", "user": {"id": "BIGINT"}, "lang": "VARCHAR", "text": "VARCHAR",
    "entities": {"hashtags": [{"text": "VARCHAR"}]}, "timestamp_ms": "VARCHAR", "timestamp": "VARCHAR",
    "created_at": "VARCHAR", "coordinates": {"coordinates": ["DOUBLE"]}, "geo": {"coordinates": ["DOUBLE"]},
    "location": {"coordinates": ["DOUBLE"]}, "delete": "VARCHAR", "limit": "VARCHAR"}"""
IS_OBJECT = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
IS_BLANK = r"regexp_full_match(line, '[ \t]*')"
_FEED_OBJECTS = f"""(
    SELECT line_id, file_name, unnest(from_json(line, '{_FEED_FIELDS}')) FROM feed_lines WHERE {IS_OBJECT})"""
_RAW_TIME_AND_LOCATION = (
    f"coalesce({MILLIS_TRUNCATED}, {SECONDS_OR_ISO}, {CREATED_AT})",
    f"coalesce({COORDINATES}, {GEO}, {LOCATION})",
)

# Subqueries for stored posts, normalised raw posts and the normalised feed. Each adds ts, day, lon and lat (null unless
# valid), norm (the normalised text), tokens, tags and words.
POSTS = _with_search_columns("posts", utc('"timestamp"'), LOCATION)
DELIVERY = _with_search_columns("raw_posts", *_RAW_TIME_AND_LOCATION)
FEED = _with_search_columns(_FEED_OBJECTS, *_RAW_TIME_AND_LOCATION)

TERMS = f"(SELECT term_id, {normalized('term')} AS word FROM watch_terms)"
AREA_POSTS = f"""(
    SELECT a.area_id, a.time_zone, p.* FROM {POSTS} p
    JOIN watch_areas a ON p.lon IS NOT NULL AND {distance("a.lon", "a.lat", "p.lon", "p.lat")} <= a.radius_m)"""


def filter_posts(
    circle: Mapping[str, float], interval: Mapping[str, int], posts: str = POSTS
) -> str:
    return (
        f"(SELECT * FROM {posts} WHERE {in_circle(circle)} AND {in_interval(interval)})"
    )


def term_hits(posts: str) -> str:
    """Return SQL that joins posts to the watched terms they contain, adding term_id, text_hits, tag_hits and hits."""
    return f"""(
    SELECT p.*, t.term_id, {count("tokens", "x = t.word")} AS text_hits, {count("tags", "x = t.word")} AS tag_hits,
        text_hits + tag_hits AS hits
    FROM {posts} p JOIN {TERMS} t ON list_contains(p.tokens || p.tags, t.word))"""


def rank(partition_by: str, order: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS INTEGER) AS rank"
