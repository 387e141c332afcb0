"""All feed lines, including the malformed ones, are synthetic test data."""

import gzip
import json
from pathlib import Path

import pytest

import geoterms
from geoterms.jobs import ingest, withdrawals
from geoterms.operators import feed_checks
from geoterms.sources.schemas import FEED
from tests.builders import HOME, TOWN_REGION, make_df, make_message, point, to_naive_utc
from tests.compare import collect_sorted_rows
from tests.failures import stopped_after_publishing, stopped_before_publishing
from tests.work import measured


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def write_lines(path, *lines):
    path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        )
    )
    return str(path)


def stored(spark, table, *columns):
    return collect_sorted_rows(geoterms.scan_posts(spark, table).select(*columns))


def test_ingest_and_word_count_end_to_end(spark, feed, table):
    flood_post = {
        "id": 1,
        "text": "Flood!",
        "timestamp_ms": 1999,
        "geo": {"coordinates": HOME[::-1]},
        "location": None,
    }
    write_lines(feed / "a.json", flood_post, flood_post, "", '{"id": 2, "text": "flo')
    (feed / "b.json.gz").write_bytes(gzip.compress(json.dumps(flood_post).encode()))
    write_lines(feed / "other.txt", flood_post)
    geoterms.ingest_posts(spark, f"{feed}/*.json*", table)
    assert (
        stored(spark, table, "timestamp", "location")
        == [(to_naive_utc(1), ("Point", HOME))] * 3
    )
    assert collect_sorted_rows(
        geoterms.word_frequency(
            geoterms.scan_posts(spark, table), "flood", **TOWN_REGION
        )
    ) == [(3, 3)]
    assert collect_sorted_rows(geoterms.malformed_lines(spark, table)) == [
        ("a.json", '{"id": 2, "text": "flo')
    ]


def test_rejects_missing_or_empty_path(spark, feed, table):
    with pytest.raises(FileNotFoundError):
        geoterms.ingest_posts(spark, f"{feed}/none*.json", table)
    with pytest.raises(ValueError):
        geoterms.ingest_posts(spark, "", table)


def test_preserves_unknown_and_conflicting_fields(spark, feed, table):
    record = {
        "user": {"id": 5, "verified": True},
        "a.b": [1],
        "day": "Monday",
        "record_id": "x",
        "text": "t",
        "Text": "T",
    }
    geoterms.ingest_posts(spark, write_lines(feed / "a.json", record), table)
    columns = (
        "user_id",
        "user.verified",
        "`a.b`",
        "input_day",
        "input_record_id",
        "text",
        "timestamp",
        "location",
    )
    assert stored(spark, table, *columns) == [
        (5, True, (1,), "Monday", "x", "t", None, None)
    ]


@pytest.mark.parametrize("schema", [None, FEED], ids=["inferred", "declared"])
def test_every_value_is_recoverable_from_column_or_raw_line(spark, feed, table, schema):
    extra_fields = [
        {"Ref": "a"},
        {"ref": "b"},
        {"Lang": "c"},
        {"user": {"ID": 4}},
        {"empty": {}},
    ]
    conforming_record = {
        "id": 9,
        "text": ': "quoted": \\',
        "geo": None,
        "user": {"id": 1, "screen_name": None},
    }
    records = [{"id": n, **fields} for n, fields in enumerate(extra_fields)]
    geoterms.ingest_posts(
        spark,
        write_lines(feed / "a.json", *records, conforming_record),
        table,
        schema=schema,
    )
    *rows, conforming_row = geoterms.scan_posts(spark, table).orderBy("id").collect()
    for row, fields in zip(rows, extra_fields, strict=True):
        assert (
            fields.items()
            <= (
                json.loads(row.misfit_line) if row.misfit_line else row.asDict()
            ).items()
        )
    assert conforming_row.misfit_line is None


def test_preserves_all_null_fields_and_fields_with_reserved_names(spark, feed, table):
    geoterms.ingest_posts(
        spark,
        write_lines(feed / "a.json", {"id": 1, "never": None, "action": "share"}),
        table,
    )
    assert stored(spark, table, "never", "input_action") == [(None, "share")]


@pytest.mark.parametrize(
    "schema, passes", [(FEED, 1), (None, 2)], ids=["declared", "inferred"]
)
def test_scans_feed_files_once_plus_once_for_schema_inference(
    spark, feed, table, schema, passes
):
    path = write_lines(
        feed / "a.json", *({"id": n, "timestamp": n} for n in range(99)), "junk"
    )
    with measured(spark) as metrics:
        geoterms.ingest_posts(spark, path, table, schema=schema)
    assert 100 <= metrics["text"] <= 100 * passes


def test_withdrawn_posts_are_deleted_and_not_reingested(spark, feed, table):
    def make_delete_notices(*ids):
        return [{"delete": {"status": {"id": n}}} for n in ids]

    def run_ingest():
        geoterms.ingest_new_files(
            spark, str(feed), table, schema=FEED, honour_deletes=True
        )

    write_lines(
        feed / "a.json",
        {"id": 1},
        {"id": 1},
        {"id": 2},
        {"id": None},
        {"limit": 5},
        *make_delete_notices(3, 9, None),
    )
    run_ingest()
    write_lines(feed / "b.json", {"id": 3}, {"id": 4}, *make_delete_notices(1, 1))
    with stopped_after_publishing():
        run_ingest()
    run_ingest()
    geoterms.append_delivery(
        make_df(spark, "raw_posts", [make_message(1, id=1)]), table
    )
    assert stored(spark, table, "id") == [(None,), (2,), (4,)]
    expected_withdrawn = [(None, 1), ("a.json", 1), ("a.json", 1), ("b.json", 3)]
    assert (
        collect_sorted_rows(withdrawals.withdrawn_posts(spark, table))
        == expected_withdrawn
    )
    assert collect_sorted_rows(withdrawals.get_unmatched_notices(spark, table)) == [
        ("a.json", 9)
    ]


def test_schema_mismatch_preserves_raw_line(spark, feed, table):
    mismatched_record = {
        "shares": "100+",
        "coordinates": {"coordinates": ["x", "y"]},
        "id": 2,
        "new": 1,
    }
    geoterms.ingest_posts(
        spark, write_lines(feed / "a.json", {"id": 1, "shares": 3}), table
    )
    geoterms.ingest_posts(spark, write_lines(feed / "b.json", mismatched_record), table)
    assert stored(spark, table, "id", "shares", "new", "misfit_line") == [
        (1, 3, None, None),
        (2, None, 1, json.dumps(mismatched_record)),
    ]


def test_files_are_ingested_exactly_once_across_interruptions_and_reruns(
    spark, feed, table
):
    file_names = ["a.json", "b [1] {x} 50%+.json", "c.json"]
    for n, name in enumerate(file_names):
        write_lines(feed / name, {"id": n}, {"id": n}, "junk")

    def run_ingest(**options):
        return geoterms.ingest_new_files(
            spark, str(feed), table, schema=FEED, **options
        )

    assert run_ingest(files_per_load=1, max_loads=1) == 1
    with stopped_before_publishing():
        run_ingest()
    assert stored(spark, table, "id") == [(0,), (0,)]
    assert (run_ingest(), run_ingest()) == (2, 0)
    geoterms.organise_table(spark, table, table)
    write_lines(feed / "d.json", " ")
    assert run_ingest() == 1
    assert collect_sorted_rows(ingest.build_file_report(spark, table)) == [
        *((name, 2, 1, 1) for name in file_names),
        ("d.json", 0, 0, 0),
    ]


def test_empty_directory_produces_empty_table(spark, feed, table):
    assert geoterms.ingest_new_files(spark, str(feed), table) == 0
    geoterms.ingest_posts(spark, str(feed), table)
    assert (
        stored(spark, table, "id")
        == collect_sorted_rows(ingest.build_file_report(spark, table))
        == []
    )


def test_append_delivery_leaves_existing_files_unchanged(spark, table):
    delivery_df = make_df(
        spark,
        "raw_posts",
        [make_message(1, lang="en", timestamp="5", coordinates=point(HOME))] * 2,
    )
    geoterms.append_delivery(delivery_df, table, name="first")
    original_files = {
        path: path.read_bytes() for path in Path(table).rglob("*.parquet")
    }
    assert geoterms.append_delivery(delivery_df, table, name="second")
    assert not geoterms.append_delivery(delivery_df, table, name="second")
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )
    assert stored(spark, table, "message_id", "lang") == [(1, "en")] * 4
    assert collect_sorted_rows(ingest.reconcile_last_load(spark, table)) == [
        ("1970-01-01", 2, 2, 2, 4)
    ]


def test_schema_profile_reports_raw_json_types(spark):
    lines = [
        '{"n": 1, "n": "1", "N": [[null], 1e999, 2]}',
        '{"n": 2, "\\ud800": {}}',
        '{"n": NaN}',
        '{"n": 1} 2',
    ]
    profile_df = feed_checks.profile_schema(
        make_df(
            spark, "feed_lines", [{"file_name": "f", "line": line} for line in lines]
        )
    )
    assert collect_sorted_rows(profile_df.drop("file_count")) == [
        ("?", "object", 1),
        ("N", "array", 1),
        ("N[]", "array", 1),
        ("N[]", "number", 1),
        ("N[][]", "null", 1),
        ("n", "number", 2),
        ("n", "string", 1),
    ]
