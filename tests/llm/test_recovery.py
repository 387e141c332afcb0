"""Tests that jobs return the same results after executor loss."""

import pytest

import corpus_pipeline
from geoterms.llm import reports
from geoterms.session import session_settings

JOBS = [
    reports.near_duplicates,
    reports.duplicate_embeddings,
    reports.likelihoods,
    corpus_pipeline.run,
]
JOBS += [
    reports.repeated_passages,
    reports.documents_for_benchmark,
    reports.token_alignments,
]


def simulate_executor_loss(spark) -> None:
    """Remove all shuffle outputs and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def values(df) -> list:
    return [value for row in sorted(df.collect()) for value in row]


def approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_by_executor_loss_after_each_checkpoint(
    spark, data_root, monkeypatch, job
):
    data_dir = str(data_root / "sf0.001")
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with session_settings(spark, {reports.KEY_SETTING: "made-up key"}):
        expected = [approx_if_float(value) for value in values(job(spark, data_dir))]
        monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
        result_df = job(spark, data_dir)
        assert values(result_df) == expected
        simulate_executor_loss(spark)
        assert values(result_df) == expected
