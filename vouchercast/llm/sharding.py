"""Shard documents along a Hilbert curve over their metadata, using only DataFrame operations.

Rows that are adjacent on the curve are close in every dimension. Each shard therefore covers a narrow range of
each dimension, so a filter on any of them can skip most shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    floor,
    getbit,
    length,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchercast.llm.frames import (
    document_key,
    pack_columns,
    settle,
    unpack_columns,
    utf8_bytes,
)
from vouchercast.llm.ordering import (
    compute_range_boundaries,
    step_function,
    with_position,
)
from vouchercast.sources.storage import join_path

DIMENSIONS = ("source", "lang", "n_chars")
BITS_PER_DIMENSION = 8
# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 8

# Maximum bits of the 63-bit sort key used for the Hilbert index. The rest hold a tie-breaking hash.
_MAX_CURVE_BITS = 40


def estimated_document_size() -> Column:
    """Return the estimated size of a document in a shard, in bytes."""
    return length(utf8_bytes("text")).cast("bigint") + ROW_OVERHEAD_BYTES


def hilbert_index(cell: Column, num_dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of ``cell``, an array of integers in ``[0, 2**bits)`` (based on Skilling, 2004).

    Both loops over the bits use ``F.aggregate``, because unrolling them would blow up query optimization time.
    """
    steps = sequence(lit(0), lit(num_dimensions * bits - 1))

    def get_bit_position(step: Column) -> Column:
        return (bits - 1 - floor(step / num_dimensions)).cast("int")

    def get_bit(axes: Column, step: Column) -> Column:
        return getbit(axes[step % num_dimensions], get_bit_position(step))

    def invert_or_swap(axes: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the current bit is set; otherwise swap them with this axis's."""
        axis = step % num_dimensions
        is_set = get_bit(axes, step) == 1
        lower_bits_mask = (
            call_function("shiftleft", lit(1).cast("bigint"), get_bit_position(step))
            - 1
        )
        xor_mask = when(is_set, lower_bits_mask).otherwise(
            axes[0].bitwiseXOR(axes[axis]).bitwiseAND(lower_bits_mask)
        )
        return transform(
            axes,
            lambda value, i: when(
                (i == 0) | (i == axis) & ~is_set, value.bitwiseXOR(xor_mask)
            ).otherwise(value),
        )

    def decode_gray_code(axes: Column) -> Column:
        """Decode the interleaved bits, which form the Gray code of the index."""
        zero = lit(0).cast("bigint")
        return aggregate(
            steps,
            zero,
            lambda index, step: 2 * index + (index + get_bit(axes, step)) % 2,
        )

    return aggregate(
        steps, cell.cast("array<bigint>"), invert_or_swap, decode_gray_code
    )


def _quantile_bucket(documents: DataFrame, dimension: str, num_buckets: int) -> Column:
    """Assign each row's value to one of ``num_buckets`` roughly equal-frequency buckets. Nulls go to bucket 0."""
    values = documents.select(documents[dimension].alias("value")).filter(
        "value IS NOT NULL"
    )
    boundaries = compute_range_boundaries(
        values.groupBy("value").count(), "value", "count", num_buckets
    )
    return step_function(
        documents[dimension], list(boundaries.values()), list(boundaries)
    )


def shard_documents(
    documents: DataFrame,
    shard_count: int,
    dimensions: Sequence[str] = DIMENSIONS,
    balance: str = "rows",
    bits: int = BITS_PER_DIMENSION,
    identity: Column | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the zero-based position within the shard) to every row.

    ``dimensions`` may have any orderable type; each is bucketed by exact quantiles, with nulls in the lowest
    bucket. Shards are contiguous ranges of the curve. With ``balance="rows"``, row counts differ by at most one.
    With ``balance="bytes"``, each shard differs from the mean size by at most the size of the largest document.
    Ties on the curve are broken by a hash of ``identity`` (id and text by default), so even a heavily skewed cell
    is spread across tasks and shards. Duplicate rows each get their own slot, and are adjacent unless ``identity``
    distinguishes them. If there are fewer rows than shards, some shards are empty.
    """
    if (
        shard_count < 1
        or balance not in ("rows", "bytes")
        or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS
    ):
        raise ValueError(
            f"Cannot cut {shard_count} shards by {balance} on {len(dimensions)} x {bits} bits"
        )
    cell = array(*(_quantile_bucket(documents, name, 2**bits) for name in dimensions))
    curve_index = hilbert_index(cell, len(dimensions), bits)
    tiebreak_hash = xxhash64(document_key() if identity is None else identity)
    packed = pack_columns(
        documents,
        draw=tiebreak_hash,
        size=estimated_document_size(),
        curve_index=curve_index,
    )
    hash_bits = 63 - bits * len(dimensions)
    sort_key = shiftleft("curve_index", hash_bits) + shiftrightunsigned(
        "draw", 64 - hash_bits
    )
    ordered = with_position(packed.withColumn("sort_key", sort_key), "sort_key", "size")
    if balance == "rows":
        row_count = ordered.count()
        start_by_shard = {
            shard: shard * row_count // shard_count for shard in range(shard_count)
        }
    else:
        start_by_shard = compute_range_boundaries(
            ordered, "position", "size", shard_count
        )
    position = col("position")
    starts = list(start_by_shard.values())
    shard_columns = {
        "shard": step_function(position, starts, list(start_by_shard)).cast("int"),
        "slot": position - step_function(position, starts, starts),
    }
    return unpack_columns(
        ordered.withColumns(shard_columns), "curve_index", "shard", "slot"
    )


def with_reading_order(sharded: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``read_order``, a sort key for training on one or all shards. Each ``seed`` gives a different order.

    The curve clusters similar rows, which helps data skipping but not training. This order is random over the
    slots, so it mixes sources and lengths and even separates duplicates of the same document.
    """
    return sharded.withColumn("read_order", xxhash64(lit(seed), "shard", "slot"))


def write_shards(
    sharded: DataFrame, path: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Write the output of ``shard_documents`` to the new directory ``path`` and return the stored rows.

    ``shards`` is partitioned by shard. ``manifest`` holds each shard's row count and min/max per dimension.
    """
    shards_path = join_path(path, "shards")
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        shards_path, partitionBy="shard"
    )
    # Write an empty table to preserve the schema even when all shards are empty.
    settle(sharded.filter(lit(False)), join_path(path, "columns"))
    stored = _read_stored_shards(sharded.sparkSession, path)
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    manifest = stored.groupBy("shard").agg(
        count("*").alias("row_count"), struct(*bounds).alias("bounds")
    )
    settle(manifest, join_path(path, "manifest"))
    return stored


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows whose dimensions fall within the inclusive ``ranges``, pruning shards that cannot match."""
    manifest, stored = spark.read.parquet(
        join_path(path, "manifest")
    ), _read_stored_shards(spark, path)
    for name, (low, high) in ranges.items():
        bounds = col("bounds").getField(name)
        manifest = manifest.filter((bounds.low <= high) & (bounds.high >= low))
    partition_filters = [
        col("shard").isin([row.shard for row in manifest.select("shard").collect()])
    ]
    return reduce(
        DataFrame.where,
        partition_filters
        + [col(name).between(*limits) for name, limits in ranges.items()],
        stored,
    )


def _read_stored_shards(spark: SparkSession, path: str) -> DataFrame:
    schema = spark.read.parquet(join_path(path, "columns")).schema
    return spark.read.schema(schema).parquet(join_path(path, "shards"))
