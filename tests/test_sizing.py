"""Tests that parallelism scales with input size without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.comparing import assert_same_rows, get_physical_plan, session_settings
from vouchercast.plans import inputs
from vouchercast.plans.audits import duplicate_receipt_audit, history_coverage
from vouchercast.plans.backfills import rolling_window_features
from vouchercast.plans.resumable import LAYOUT_STAGE, StagedBuild
from vouchercast.plans.scores import blend_weight_search
from vouchercast.sources import sizing
from vouchercast.sources.sizing import sized_for, get_session_for_tasks
from vouchercast.sources.storage import bytes_below, stage
from vouchercast.sources.tables import STORE_LOG, get_table_path

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_table_size_without_modifying_caller_session(
    spark, odd_campaign, monkeypatch
):
    assert sized_for(spark, odd_campaign, STORE_LOG) is spark
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        sized_spark = sized_for(spark, odd_campaign, STORE_LOG)
        assert spark.conf.getAll == original_conf
    assert int(sized_spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == bytes_below(
        spark, get_table_path(spark, odd_campaign, STORE_LOG)
    )
    assert (
        sized_spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1"
    )
    assert sized_spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


@pytest.mark.parametrize(
    "job",
    [
        rolling_window_features,
        duplicate_receipt_audit,
        history_coverage,
        blend_weight_search,
    ],
)
def test_job_on_large_logs_uses_more_partitions_and_returns_same_rows(
    spark, odd_campaign, monkeypatch, job
):
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "1"}):
        expected_df = job(spark, odd_campaign)
        monkeypatch.setattr(sizing, "bytes_below", lambda *_: 2 * sizing.TASK_BYTES)
        actual_df = job(spark, odd_campaign)
        assert int(actual_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)) >= 2
        assert_same_rows(actual_df, expected_df)


def test_staged_build_uses_more_buckets_for_large_logs(
    spark, odd_campaign, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "bytes_below", lambda *_: 4 * sizing.TASK_BYTES)
    build = StagedBuild(spark, odd_campaign, str(tmp_path))
    build.run(only=[])
    assert build.read(LAYOUT_STAGE).first().bucket_count == 12


def test_large_file_written_by_one_task_is_read_in_parallel(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**16)
    staged_df = stage(
        get_session_for_tasks(spark, 1000)
        .range(200_000, numPartitions=1)
        .select(xxhash64("id").alias("user_id"))
    )
    rows_per_task = (
        staged_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == 200_000 and rows_per_task.max() < 40_000


def test_highly_compressed_table_is_not_broadcast(spark):
    sized_spark = get_session_for_tasks(spark, 9)

    def get_final_join_plan(user_count):
        count_exprs = (f"id % {n} AS count_{n}" for n in range(2, 12))
        staged_df = stage(sized_spark.range(user_count).selectExpr("id", *count_exprs))
        joined_df = (
            sized_spark.range(2_000_000)
            .join(staged_df, "id", "left")
            .select(F.max(F.hash("*")))
        )
        joined_df.collect()
        return get_physical_plan(joined_df).split("== Initial Plan ==")[0]

    assert "Broadcast" not in get_final_join_plan(500_000)
    assert "Broadcast" in get_final_join_plan(500)


def test_partitioned_write_does_not_require_sort(spark, tmp_path):
    sized_spark = get_session_for_tasks(spark, 9)
    sized_spark.sql(
        f"CREATE TABLE by_split (id bigint) USING parquet PARTITIONED BY (split_no bigint) LOCATION '{tmp_path}'"
    )
    try:
        (plan,) = sized_spark.sql(
            "EXPLAIN INSERT INTO by_split SELECT id, id % 3 FROM range(90)"
        ).first()
    finally:
        sized_spark.sql("DROP TABLE by_split")
    assert "WriteFiles" in plan and "Sort" not in plan
    df = sized_spark.range(90, numPartitions=1).selectExpr(
        "id", f"id % {2 * sizing.MAX_OPEN_FILES} AS split_no"
    )
    assert_same_rows(stage(df, ["split_no"]), df)


def test_large_jobs_use_stronger_compression_unless_codec_is_configured(spark):
    def measure_staged_bytes():
        staged_df = stage(
            get_session_for_tasks(spark, 9).range(
                10**10, 10**10 + 300_000, numPartitions=1
            )
        )
        return sum(bytes_below(spark, path) for path in staged_df.inputFiles())

    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        snappy_bytes = measure_staged_bytes()
    assert measure_staged_bytes() < 0.7 * snappy_bytes
