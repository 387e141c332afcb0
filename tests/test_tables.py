from itertools import pairwise
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import geoterms
from geoterms.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from geoterms.jobs.merging import increment_counts, replace_rows
from geoterms.operators.selection import within_interval
from geoterms.session import materialize, scratch_path, session_settings, get_shared_dir
from geoterms.sources import post_table
from geoterms.sources.dataset import load, table_path
from geoterms.sources.files import Storage
from geoterms.sources.result_table import ResultTable
from geoterms.sources.table import Table
from tests.awkward_data import CENTRES, FLOOD_START
from tests.builders import DAY, TOWN_REGION, make_df, make_message, post, make_posts_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.failures import stopped_after_renames, stopped_before_publishing


@pytest.fixture(scope="module")
def organised(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("organised") / "odd [name] {x}")
    geoterms.organise_table(spark, table_path(awkward_dir, "posts"), path)
    return path


def test_named_load_is_idempotent_even_after_rewrite(spark, table):
    target = Table(spark, table)
    assert target.append(spark.range(2), name="monday")
    assert not target.append(spark.range(2), name="monday")
    target.replace(target.read().filter("id > 0"))
    assert not target.append(spark.range(2), name="monday")
    assert target.append(spark.range(1)) and target.append(spark.range(1))
    assert collect_sorted_rows(target.read()) == [(0,), (0,), (1,)]


def test_failed_and_interrupted_writes_leave_table_unchanged(spark, table):
    target = Table(spark, table)
    target.append(spark.range(1))
    with pytest.raises(Exception, match="bad row"):
        target.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "bad row").isNull())
        )
    with stopped_before_publishing():
        target.append(spark.range(5, 6), name="late")
    assert collect_sorted_rows(target.read()) == [(0,)]
    target.append(spark.range(5, 6), name="late")
    assert collect_sorted_rows(target.read()) == [(0,), (5,)]


def test_reads_have_snapshot_isolation(spark, table):
    target = Table(spark, table)
    target.append(spark.range(1))
    snapshot = target.read()
    target.append(spark.range(1))
    target.replace(spark.range(7, 8))
    assert (collect_sorted_rows(snapshot), collect_sorted_rows(target.read())) == (
        [(0,)],
        [(7,)],
    )


def test_rewrite_fails_on_concurrent_append_without_losing_data(
    spark, table, monkeypatch
):
    target = Table(spark, table)
    target.append(spark.range(1))

    def write_after_concurrent_append(storage, path, text):
        monkeypatch.undo()
        Table(spark, table).append(spark.range(5, 6))
        storage.write_text(path, text)

    monkeypatch.setattr(Storage, "write_text", write_after_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        target.replace(target.read())
    assert collect_sorted_rows(target.read()) == [(0,), (5,)]


def test_schema_evolution_allows_new_fields_but_rejects_type_changes(spark, table):
    target = Table(spark, table)
    target.append(spark.sql("SELECT named_struct('a', 1) AS s"))
    target.append(spark.sql("SELECT 'x' AS t, named_struct('b', 3, 'a', 2) AS s"))
    assert collect_sorted_rows(target.read()) == [((1, None), None), ((2, 3), "x")]
    with pytest.raises(ValueError, match="does not fit"):
        target.append(spark.sql("SELECT named_struct('a', 'text') AS s"))


def test_rewrite_preserves_attachments(spark, table):
    target = Table(spark, table)
    for n in 1, 2:
        target.append(spark.range(1), attachments={"notes": spark.range(n, n + 1)})
    target.replace(spark.range(0))
    assert (
        collect_sorted_rows(target.read()),
        collect_sorted_rows(target.attachment("notes")),
    ) == ([], [(1,), (2,)])


def test_rejects_directory_with_unrelated_files_and_unsafe_load_names(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(ValueError, match="load name"):
        Table(spark, str(tmp_path / "new")).append(spark.range(1), name="../up")
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_result_rows_are_replaced_and_deleted_in_plain_parquet(spark, table):
    def make_counts_df(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(day, area, n)")

    def verify_and_collect():
        assert_same_rows(spark.read.parquet(table).drop("date"), counts.read())
        return collect_sorted_rows(counts.read())

    counts = ResultTable(spark, table, "date", F.date_from_unix_date("day"))
    increment_counts(
        counts,
        make_counts_df("(1, 1, 10), (1, 2, 20), (2, 1, 30)"),
        ["day", "area"],
        name="a",
    )
    untouched_files = set(Path(table).glob("date=1970-01-03/*"))
    replace_rows(
        counts, make_counts_df("(1, 1, 11L)"), spark.sql("SELECT 1 AS day"), name="b"
    )
    assert verify_and_collect() == [(1, 1, 11), (2, 1, 30)]
    increment_counts(counts, make_counts_df("(1, 2, 22)"), ["day", "area"], name="c")
    assert not increment_counts(
        counts, make_counts_df("(9, 9, 9)"), ["day", "area"], name="a"
    )
    assert verify_and_collect() == [(1, 1, 11), (1, 2, 22), (2, 1, 30)]
    assert untouched_files and untouched_files == set(
        Path(table).glob("date=1970-01-03/*")
    )
    increment_counts(
        counts, counts.read().withColumn("n", -F.col("n")), ["day", "area"], name="d"
    )
    assert verify_and_collect() == []


@pytest.mark.parametrize("renames", range(1, 7))
def test_merge_interrupted_between_renames_is_applied_exactly_once(
    spark, table, renames
):
    deltas = spark.sql("SELECT * FROM VALUES (1, 10), (2, 20) AS t(day, n)")
    counts = ResultTable(spark, table, "date", F.date_from_unix_date("day"))
    increment_counts(counts, deltas, ["day"], name="first")
    with stopped_after_renames(renames):
        increment_counts(counts, deltas, ["day"], name="second")
    assert not increment_counts(counts, deltas, ["day"], name="second")
    assert collect_sorted_rows(spark.read.parquet(table).drop("date")) == [
        (1, 20),
        (2, 40),
    ]


def test_reorganising_preserves_all_rows_and_columns(spark, awkward_dir, organised):
    source_df = load(spark, awkward_dir, "posts")
    geoterms.organise_table(spark, organised, organised)
    assert_same_rows(
        post_table.drop_layout_columns(geoterms.scan_posts(spark, organised)), source_df
    )
    assert geoterms.describe_layout(spark, organised).partitioned_by == ("day",)
    assert "not organised" in str(
        geoterms.describe_layout(spark, table_path(awkward_dir, "posts"))
    )


@pytest.mark.parametrize("centre", CENTRES[2:])
@pytest.mark.parametrize(
    "radius_m, start", [(900, FLOOD_START + 900), (12_000_000, -DAY)]
)
def test_data_skipping_does_not_change_results(
    spark, awkward_dir, organised, centre, radius_m, start
):
    region = {
        "lon": centre[0],
        "lat": centre[1],
        "radius_m": radius_m,
        "start": start,
        "end": FLOOD_START + DAY,
    }
    pruned, unpruned = (
        collect_sorted_rows(geoterms.in_region(posts, **region).select("record_id"))
        for posts in (
            geoterms.scan_posts(spark, organised),
            load(spark, awkward_dir, "posts"),
        )
    )
    assert pruned == unpruned != []


def assert_sorted_with_statistics(spark, table):
    paths = list(
        Path(geoterms.describe_layout(spark, table).folder).glob(
            "*/day=2013-12-12/*.parquet"
        )
    )
    assert paths
    for parquet_file in map(pq.ParquetFile, paths):
        cells = parquet_file.read(["cell"])["cell"].drop_null().to_pylist()
        columns = parquet_file.metadata.row_group(0).to_dict()["columns"]
        assert cells == sorted(cells)
        assert {"timestamp", "lon", "lat"} <= {
            column["path_in_schema"] for column in columns if column["is_stats_set"]
        }


def test_rewritten_files_are_sorted_by_cell_and_have_column_statistics(
    spark, organised
):
    assert_sorted_with_statistics(spark, organised)


def test_appended_files_are_organised_and_have_unique_record_ids(
    spark, awkward_dir, table
):
    raw_posts = load(spark, awkward_dir, "raw_posts")
    geoterms.append_delivery(raw_posts, table)
    assert_sorted_with_statistics(spark, table)
    assert (
        geoterms.scan_posts(spark, table).select("record_id").distinct().count()
        == raw_posts.count()
    )


def test_posts_with_min_and_max_timestamps_can_be_stored_and_queried(spark, table):
    boundary_posts = make_df(
        spark,
        "raw_posts",
        [
            make_message(1, timestamp=str(ts))
            for ts in (MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
        ],
    )
    geoterms.append_delivery(boundary_posts, table)
    result = within_interval(
        geoterms.scan_posts(spark, table), start=-(10**30), end=10**30
    )
    assert collect_sorted_rows(result.select(F.unix_seconds("timestamp"))) == [
        (MIN_EPOCH_SECONDS,),
        (MAX_EPOCH_SECONDS,),
    ]


def test_radius_query_skips_most_rows_in_large_day_partition(spark, table):
    global_posts = spark.range(400_000).selectExpr(
        "timestamp_seconds(0) AS timestamp",
        "named_struct('type', 'Point', 'coordinates', array(rand(1) * 360 - 180, rand(2) * 180 - 90)) AS location",
    )
    post_table.rewrite_posts(global_posts, table)
    nearby_posts = geoterms.in_region(
        geoterms.scan_posts(spark, table), **TOWN_REGION | {"radius_m": 200_000}
    )
    assert (
        len(nearby_posts.collect())
        == geoterms.in_region(
            global_posts, **TOWN_REGION | {"radius_m": 200_000}
        ).count()
        > 0
    )
    scan = nearby_posts._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 100_000


def test_files_in_day_partition_have_non_overlapping_cell_ranges(spark, table):
    rng = Random(1)
    posts = [
        post(place=(rng.uniform(-180, 180), rng.uniform(-90, 90))) for _ in range(2_000)
    ]
    post_table.rewrite_posts(make_posts_df(spark, posts), table)
    cells_per_file = sorted(
        pq.ParquetFile(path).read(["cell"])["cell"].to_pylist()
        for path in Path(table).rglob("*.parquet")
    )
    assert len(cells_per_file) > 1 and all(
        previous[-1] <= current[0] for previous, current in pairwise(cells_per_file)
    )


def test_identical_posts_are_spread_across_partitions_to_avoid_skew(spark):
    skewed_posts = spark.range(0, 8_000, 1, 8).selectExpr(
        "timestamp_seconds(0) AS timestamp",
        "named_struct('type', 'Point', 'coordinates', array(1D, 2D)) AS location",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            post_table.organise(skewed_posts)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) <= 2_000


def test_appended_rows_get_ids_above_existing_maximum(spark, table):
    post_table.rewrite_posts(make_posts_df(spark, [post("old", record_id=500)]), table)
    new_posts = make_posts_df(spark, [post("new"), post("new")]).drop(
        "record_id", "loaded_at"
    )
    for batch in new_posts, new_posts.limit(0), new_posts:
        post_table.append_posts(batch, table)
    ids = collect_sorted_rows(geoterms.scan_posts(spark, table).select("record_id"))
    assert len(set(ids)) == 5 and ids[0] == (500,)


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "x").startswith(checkpoint_dir) and scratch_path(
        spark, "x"
    ) != scratch_path(spark, "x")
    assert materialize(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
