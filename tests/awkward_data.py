"""Generate a test dataset dense in edge cases. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    DAY,
    HOME,
    area,
    make_arrow_table,
    make_message,
    notice,
    point,
    post,
    random_point_in_circle,
    search,
    update,
)

FLOOD_START = 1_386_806_400
NEW_YEARS_EVE = 1_388_448_000
CENTRES = [
    HOME,
    HOME,
    HOME,
    (179.999, -16.8),
    (0.0, -89.995),
    (-0.001, 0.001),
    (30.0, 89.999),
]
EDGE_COORDINATES = [
    HOME,
    HOME,
    (180.0, -16.8),
    (-180.0, -16.801),
    (12.0, -90.0),
    (0.0, 90.0),
    (0.0, 0.0),
    (*HOME, 1655.0),
]
INVALID_COORDINATES = [
    (),
    (1.0,),
    (None, 2.0),
    (3.0, None),
    (181.0, 0.0),
    (40.01, -105.27),
    (0.0, 90.001),
]
EDGE_TIMES = [
    -1.5,
    0,
    2_085_978_496,
    FLOOD_START - 0.001,
    NEW_YEARS_EVE,
    NEW_YEARS_EVE + DAY,
    NEW_YEARS_EVE + DAY + 0.001,
]
WORDS = (
    "flood|flood|flood|FLOOD!|\ufb02ood|\uff26\uff2c\uff2f\uff2f\uff24|floods|floodflood|river_flood|#flood|"
    "flood warning|Boulder|boulder's|drunk|rain|the|the|caf\u00e9|cafe\u0301|cafe|12 cm|"
    '\u0432\u043e\u0434\u0430|\u5c71\u5ddd|\u092e\u093e\u0928\u0947|\U0001f30a|\U00020000|\n|\u00a0|"quoted\\'
).split("|")
TAGS = [
    "flood",
    "Flood",
    "\ufb02ood",
    " flood",
    "river_flood",
    "Boulder",
    "rain",
    "",
    None,
    "\ufb03",
    "\U00020000",
    "\ufffd",
]
MILLIS = [
    "1386806400999",
    "+1386806400001",
    "-1500",
    "0",
    "n/a",
    "",
    "1.38847E+12",
    " 5",
    "9" * 19,
    "253402300800000",
    None,
]
RAW_TIMES = [
    "1386806461",
    "-5",
    "2013-12-12T01:02:03Z",
    "2013-12-12T23:30:00-07:00",
    "2013-12-12T01:02:03",
    "1386806400000",
    "?",
]
ENGLISH_DATES = [
    "Tue Dec 31 23:30:00 -0700 2013",
    "Thu Dec 12 08:15:00 +0530 2013",
    "Thu Dec 12 08:1",
    "",
    None,
]
FILE_NAMES = ["live-0.json", "_hidden +1%20 [x].json.gz", "007", "a=b,c.json"]
MALFORMED_LINES = [
    "",
    " \t",
    "reset",
    '{"id": 1',
    '{"id": 1} tail',
    '{"id": 1}{"id": 2}',
    '[{"id": 1}]',
    "null",
    "7",
    "{'id': 1}",
]
JSON_FRAGMENTS = [
    '{"id":7,"screen_name":"x"},"lang":"en"',
    '{"id":7},{"id":8}',
    '{"id":7}],"items":[{},{"id":8}',
    '{"id":7}]}',
]
DELETE_NOTICES = [
    '{"delete": {"status": {"id": 1, "user_id": 99}}}',
    '{"\\u0064elete": {"status": {"id": 3}}}',
    '{"delete": {"status": {"id": null}}}',
    '{"delete": {"status": {"id": 987654}}}',
    '{"delete": true, "id": 5}',
]
EDGE_JSON_OBJECTS = [
    "{}",
    ' {"limit": {"track": 5}} ',
    '{"delete": null, "id": 3}',
    '{"deep": [[{"Key": true}], []], "day": 5}',
]


def _place(random: Random):
    draw = random.random()
    if draw < 0.2:
        return random.choice([None, None, random.choice(INVALID_COORDINATES)])
    if draw < 0.4:
        return random.choice(EDGE_COORDINATES)
    return random_point_in_circle(
        random, random.choice(CENTRES), random.choice([800, 6_000])
    )


def _time(random: Random):
    draw = random.random()
    if draw < 0.2:
        return random.choice([None, random.choice(EDGE_TIMES)])
    return FLOOD_START + 900 * random.randrange(200) + random.choice([0, 0, 0.001])


def _random_content(random: Random) -> dict:
    tags = [
        random.choice([{"text": tag}] * 9 + [None])
        for tag in random.choices(TAGS, k=random.randrange(4))
    ]
    if random.random() < 0.2:
        chain_index = random.randrange(40)
        tags += [{"text": f"Chain{chain_index}"}, {"text": f"chain{chain_index + 1}"}]
    coordinates = _place(random)
    return {
        "id": random.choice([None, 1, *[random.randrange(600)] * 4]),
        "lang": random.choice(["en", "und", None]),
        "text": random.choice(
            [None, *[" ".join(random.choices(WORDS, k=random.randrange(7)))] * 9]
        ),
        "entities": random.choice(
            [None, {"hashtags": None}, *[{"hashtags": tags}] * 6]
        ),
        "timestamp_ms": random.choice(MILLIS),
        "created_at": random.choice(ENGLISH_DATES),
        "coordinates": random.choice(
            [None, {"type": None, "coordinates": None}, point(coordinates)]
        ),
        "geo": point(coordinates and coordinates[1::-1]),
    }


def _random_user_id(random: Random):
    return random.choice([None, 7, 7, *[random.randrange(40)] * 4])


def _random_post(random: Random) -> dict:
    content = _random_content(random)
    loaded_at = random.choice([FLOOD_START + DAY, FLOOD_START + 2 * DAY, NEW_YEARS_EVE])
    row = (
        post(
            at=_time(random),
            place=_place(random),
            loaded=loaded_at,
            user_id=_random_user_id(random),
        )
        | content
    )
    return row | {"location": content["geo"]} if random.random() < 0.08 else row


def _random_raw_post(random: Random) -> dict:
    return _random_content(random) | {
        "timestamp": random.choice([None, *RAW_TIMES]),
        "location": point(_place(random)),
    }


def _random_feed_line(random: Random) -> str:
    if random.random() < 0.25:
        return random.choice(MALFORMED_LINES + EDGE_JSON_OBJECTS)
    fields = _random_raw_post(random) | {
        "user": {"id": _random_user_id(random)},
        "share_count": random.choice([3, "100+"]),
    }
    if random.random() < 0.2:
        fields |= random.choice(
            [
                {"timestamp_ms": 1386806400999},
                {"timestamp_ms": None, "timestamp": 1386806461},
            ]
        )
    payload = {
        name: value
        for name, value in fields.items()
        if value is not None or random.random() < 0.5
    }
    return json.dumps(payload, ensure_ascii=random.random() < 0.5)


def build_edge_case_tables() -> dict[str, list[dict]]:
    random = Random(5)
    messages = [
        make_message(
            n,
            received=random.randrange(5),
            user_id=_random_user_id(random),
            **_random_raw_post(random),
        )
        for n in range(200)
    ]
    updates = [
        update(
            n,
            random.choice([1, random.randrange(1_000)]),
            issued=random.randrange(3),
            at=_time(random),
            place=_place(random),
        )
        for n in range(400)
    ]
    lines = [
        {"file_name": random.choice(FILE_NAMES), "line": _random_feed_line(random)}
        for _ in range(300)
    ]
    patterns = ("FLO+D(s)?", r"\S+ \d+", "^the", "(", "*x")
    return {
        "posts": [_random_post(random) for _ in range(900)],
        "raw_posts": messages + random.choices(messages, k=30),
        "feed_lines": [
            *lines,
            {"file_name": "only-blank.json", "line": ""},
            *(
                {"file_name": "only-junk.json", "line": line}
                for line in ("?", *JSON_FRAGMENTS)
            ),
            *(
                {"file_name": name, "line": line}
                for name, line in zip(FILE_NAMES * 2, DELETE_NOTICES)
            ),
        ],
        "post_updates": updates + random.choices(updates, k=50),
        "mention_labels": [
            {
                "record_id": random.randrange(950),
                "relevant": random.choice([0, 1, None]),
            }
            for _ in range(600)
        ],
        "searches": [
            *(
                search("flood", centre, radius)
                for centre in CENTRES[2:]
                for radius in (0, 700, 50_000, 9e6, 2.004e7)
            ),
            *(
                search(word, match_type=match_type)
                for word in ("Flood", "", "cafe\u0301")
                for match_type in ("substring", "Substring")
            ),
            *(
                search(pattern, regex=True, include_hashtags=include_tags)
                for pattern in patterns
                for include_tags in (None, False)
            ),
            search("flood", radius_m=-1),
            search("flood", (40.01, -105.27)),
            search("flood", start_s=5, end_s=4),
            search("flood", start_s=-DAY, end_s=0),
            search("flood", start_s=NEW_YEARS_EVE, end_s=NEW_YEARS_EVE + DAY),
        ],
        "watch_areas": [
            area(time_zone="America/Denver"),
            area(time_zone="Asia/Kathmandu"),
            area(radius_m=0, kind="venue"),
            area(radius_m=1_500_000, kind="wide"),
            area((-131.4, -48.2), 100),
            *(
                area(centre, radius, time_zone="Pacific/Fiji")
                for centre in CENTRES[3:]
                for radius in (900, 300_000)
            ),
        ],
        "watch_terms": [
            {"term": term}
            for term in (
                "flood",
                "Flood",
                "\ufb02ood",
                " flood",
                "river_flood",
                "cafe\u0301",
                "the",
                "12",
                "flood warning",
                "zzz",
            )
        ],
        "post_deletes": [
            notice(
                _random_content(random)["id"],
                issued=random.choice([0, FLOOD_START + 2 * DAY, NEW_YEARS_EVE + 1]),
            )
            for _ in range(60)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(folder, build_edge_case_tables())
