"""Collect Spark task metrics for a block of code using a temporary event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def measured(spark):
    """Yield a counter of rows ``written``, ``shuffled``, and read per file format, populated when the block exits.

    Rows read from a checkpoint are counted under ``rdd``.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        _accumulate_metrics(
            map(json.loads, Path(log_dir, "log").read_text().splitlines()), row_counts
        )


def _accumulate_metrics(events, row_counts):
    source_by_accumulator_id = {}
    for event in events:
        source_by_accumulator_id.update(_scan_metrics(event.get("sparkPlanInfo", {})))
        if metrics := event.get("Task Metrics"):
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            for metric in event["Task Info"]["Accumulables"]:
                if metric["ID"] in source_by_accumulator_id:
                    row_counts[source_by_accumulator_id[metric["ID"]]] += int(
                        metric["Update"]
                    )


def _scan_metrics(node):
    source = (
        "rdd"
        if node.get("nodeName") == "Scan ExistingRDD"
        else node.get("metadata", {}).get("Format")
    )
    if source:
        row_count_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from (
            (metric["accumulatorId"], source.lower()) for metric in row_count_metrics
        )
    for child in node.get("children", []):
        yield from _scan_metrics(child)
