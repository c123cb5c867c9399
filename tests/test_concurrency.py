"""Tests for running Spark actions concurrently."""

import pytest

from vouchercast.concurrency import map_concurrently, run_concurrently


def test_map_concurrently_preserves_order_and_inherits_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("spark.jobGroup.id")), range(9)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(n, "nightly") for n in range(9)]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
