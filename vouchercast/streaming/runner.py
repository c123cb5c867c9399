"""Run streaming queries until all available input files are processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vouchercast.sources.storage import claim_folder, join_path

# Input size per micro-batch. Limits how much data a batch caches and how much is reprocessed after a failure.
DEFAULT_BATCH_BYTES = 2**34

# Without a watermark, state grows with key cardinality, so it is kept on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_STORE_SETTINGS`` not set on the session. A query copies them when it starts."""
    missing_settings = {
        key: value
        for key, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def process_available_batches(
    stream: DataFrame,
    output_path: str,
    process_batch: Callable[[int, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with the ID and rows of each available micro-batch of ``stream``, then stop.

    The checkpoint is stored under ``output_path``. After a failure, the last batch is replayed with the same
    ID, so ``process_batch`` must be idempotent, like the table writes in ``sources.batch_tables``.

    If the checkpoint is lost, batch IDs restart at 0 and new batches would be mistaken for replays.
    The query also gets a new ID, so the directory is tied to the first query ID that writes to it and rejects others.
    """
    spark = stream.sparkSession

    def claim_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        claim_folder(
            spark,
            output_path,
            "stream",
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
        )
        process_batch(batch_id, batch_df)

    writer = stream.writeStream.foreachBatch(claim_and_process_batch).trigger(
        availableNow=True
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start(
            outputMode=output_mode,
            checkpointLocation=join_path(output_path, "progress"),
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
