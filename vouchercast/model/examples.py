"""Binned datasets for tree training, with each feature value replaced by its bin index."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from vouchercast.features.selection import input_array, to_input_matrix
from vouchercast.model.bins import ValueBins
from vouchercast.model.bundles import bundle_features

# Small enough for a shard's arrays to fit in the CPU cache.
ROWS_PER_SHARD = 2**17
# Partition across all cores, provided each task gets enough rows to justify the cost of returning its histograms.
MIN_ROWS_PER_TASK = 2**15
MAX_ROWS_PER_TASK = 2**22

_BLOCKS_SCHEMA = "task int, bins binary, labels binary, places binary"

# The ``BundledBins`` arrays by name, plus ``labels`` and ``places`` (row hashes) with one entry per example.
# A plain dict can be serialized and deserialized by executors that do not have this package installed.
Shard = dict[str, np.ndarray]


def validate_inputs(df: DataFrame, inputs: Sequence[str]) -> None:
    """Raise ``ValueError`` if any input column is missing. Columns are matched by name, so order does not matter."""
    if missing_cols := [name for name in inputs if name not in set(df.columns)]:
        raise ValueError(f"The rows lack the model inputs {missing_cols}")


@dataclass(frozen=True)
class BinnedDataset:
    """Labelled rows and their bins, reusable across models and processed in ``tasks`` partitions.

    ``matrix`` caches the ``shards`` RDD while several training runs share it.
    """

    rows: DataFrame
    bins: ValueBins
    row_count: int
    positives: int
    tasks: int
    matrix: RDD[Shard] | None = None

    @classmethod
    def of(
        cls, df: DataFrame, inputs: Sequence[str], bins: ValueBins | None = None
    ) -> BinnedDataset:
        """Build from a materialized, labelled dataset. Bins are computed from ``df`` unless ``bins`` is given."""
        validate_inputs(df, inputs)
        bins = bins or ValueBins.of(df, inputs)
        row_hash = expr(f"xxhash64({', '.join(sorted(df.columns))})")
        examples_df = df.select(
            input_array(list(bins.by_input)).alias("values"),
            "label",
            row_hash.alias("place"),
        )
        row_count, positives = examples_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(row_count / MIN_ROWS_PER_TASK),
        )
        tasks = max(2, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))
        return cls(examples_df, bins, row_count, positives, tasks)

    @cached_property
    def checksum(self) -> int:
        """An order-independent checksum for comparing datasets. Computing it scans all columns."""
        return int(
            self.rows.selectExpr("sum(CAST(place AS DECIMAL(20, 0)))").first()[0] or 0
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature names, in the row order of a shard's bin matrix."""
        return tuple(self.bins.by_input)

    @property
    def base_rate(self) -> float:
        """The fraction of positive labels, or 0.5 for an empty dataset."""
        return self.positives / self.row_count if self.row_count else 0.5

    @property
    def has_both_labels(self) -> bool:
        """Whether the dataset contains both positive and negative examples."""
        return 0 < self.positives < self.row_count

    def shards(self, thresholds: Sequence[np.ndarray]) -> RDD[Shard]:
        """Return shards of binned rows. A value's bin index is the count of its feature's ``thresholds`` at or below it.

        Rows are hash-partitioned after binning, so only one byte per value is shuffled.
        """
        blocks_df = self.rows.mapInArrow(
            partial(_bin_batches, thresholds, self.tasks), _BLOCKS_SCHEMA
        )
        return blocks_df.repartitionById(self.tasks, "task").rdd.mapPartitions(
            partial(_build_shards, self.bins.counts)
        )


def _bin_batches(
    thresholds: Sequence[np.ndarray], tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = to_input_matrix(batch["values"], len(thresholds))
        arrays = {
            "bins": np.array(
                [
                    np.searchsorted(*pair, side="right")
                    for pair in zip(thresholds, values)
                ],
                np.uint8,
            ),
            "labels": batch["label"].to_numpy(zero_copy_only=False) == 1,
            "places": batch["place"].to_numpy(),
        }
        row_partitions = (arrays["places"] % tasks).astype(np.int32)
        partition_ids, counts = np.unique(row_partitions, return_counts=True)
        row_indices = np.split(
            row_partitions.argsort(stable=True), counts.cumsum()[:-1]
        )
        blocks = {
            name: [array.take(idx, axis=-1).tobytes() for idx in row_indices]
            for name, array in arrays.items()
        }
        yield pa.record_batch({"task": partition_ids, **blocks})


def _build_shards(bin_counts: np.ndarray, blocks: Iterable[Row]) -> Iterator[Shard]:
    """Merge blocks into shards. Flush half the buffer at a time, since a small final shard would limit bundle size."""
    buffer, row_count = [], 0
    for block in blocks:
        buffer.append(block)
        row_count += len(block.labels)
        if row_count >= 2 * ROWS_PER_SHARD:
            buffer, to_flush = buffer[: len(buffer) // 2], buffer[len(buffer) // 2 :]
            row_count = sum(len(block.labels) for block in buffer)
            yield _merge_blocks(to_flush, bin_counts)
    if buffer:
        yield _merge_blocks(buffer, bin_counts)


def _merge_blocks(blocks: Sequence[Row], bin_counts: np.ndarray) -> Shard:
    bins = np.hstack(
        [
            np.frombuffer(block.bins, np.uint8).reshape(-1, len(block.labels))
            for block in blocks
        ]
    )
    return {
        **bundle_features(bins, bin_counts),
        "labels": np.frombuffer(b"".join(block.labels for block in blocks), np.int8),
        "places": np.frombuffer(b"".join(block.places for block in blocks), np.uint64),
    }
