import json

import pyarrow.parquet as pq
import pytest

from geoterms.cli import main
from tests.builders import HOME, make_arrow_table, notice, post, update

REGION_ARGS = (
    "--lon -105.27 --lat 40.01 --radius-m 5000 --start 0 --end 9999999999".split()
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_ingest_backfill_inspect_and_count(run, tmp_path, table):
    feed_path = tmp_path / "feed.json"
    flood_post = {
        "text": "Floods!",
        "entities": {"hashtags": [{"text": "flood"}]},
        "timestamp": 5,
        "location": {"coordinates": HOME},
    }
    feed_path.write_text(f"{json.dumps(flood_post)}\n{{}}\n")
    for stored in True, False:
        assert run("ingest", feed_path, table, "--name", "monday") == [
            {"stored": stored}
        ]
    assert run("backfill", table) == [
        {"found": 1, "updated": 0, "gained_time": 0, "gained_place": 0}
    ]
    summary, layout = run("inspect", table)
    assert (summary["post_count"], layout["partitioned_by"]) == (2, ["day"])
    assert run("count", table, *REGION_ARGS) == [{"post_count": 1}]
    assert run("word", table, "flood", *REGION_ARGS, "--match-type", "substring") == [
        {"occurrences": 2, "without_hashtags": 1}
    ]
    assert run(
        "word", table, "fl.*s", *REGION_ARGS, "--regex", "--no-hashtags", "--by-day"
    ) == [{"day": "1970-01-01", "occurrences": 1}]


def test_history_withdrawal_and_release(run, tmp_path, table):
    inputs = {
        "posts": [post("flood", id=n, user_id=n) for n in range(3)],
        "post_updates": [update(1, 2, issued=20, place=(0, 0))],
        "post_deletes": [notice(0, issued=10)],
    }
    for name, rows in inputs.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / name)
    run("history", *(tmp_path / name for name in inputs), tmp_path / "history")
    for as_of, count in (9.5, 3), (10, 2), (20, 1):
        assert run("count", tmp_path / "history", "--as-of", as_of, *REGION_ARGS) == [
            {"post_count": count}
        ]
    run("organise", tmp_path / "posts", "--to", table)
    run("withdraw", table, tmp_path / "post_deletes")
    result = run("release", table, "flood", tmp_path / "release", "--min-authors", 2)
    assert result == [{"published": 2, "withheld": 0, "unusable": 0}]


def test_only_new_files_are_loaded(run, tmp_path, table):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.json").write_text("{}")
    for count in 1, 0:
        assert run("ingest", tmp_path / "feed", table, "--only-new") == [
            {"files_loaded": count}
        ]


def test_reports_run_by_name(run, awkward_dir):
    assert run("report", "post_count", awkward_dir) == [{"post_count": 900}]


@pytest.mark.parametrize(
    "region",
    [
        REGION_ARGS[:-2],
        [*REGION_ARGS, "--lat", "north"],
        [*REGION_ARGS, "--radius-m", "-1"],
    ],
)
def test_rejects_missing_and_invalid_arguments(run, awkward_dir, region):
    with pytest.raises(SystemExit) as exc_info:
        run("count", f"{awkward_dir}/posts.parquet", *region)
    assert exc_info.value.code == 2
