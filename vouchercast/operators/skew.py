"""Salted equi-joins for skewed join keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle,
which an aggregated feature table does not. This module detects hot keys and salts them instead: their
rows are distributed across several shards, and the other side's rows are replicated to each shard.
Other keys are not split, and Spark can still broadcast a side that it finds to be small.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, sequence

Keys = tuple[str, ...]

# A shard is a quarter of an average partition, with a minimum size so that salting is worth its overhead.
SHARDS_PER_PARTITION = 4
MIN_SHARD_ROWS = 10_000
# Keys above MAX_SHARD_ROWS are salted regardless of partition size, if among the MAX_HOT_KEYS most frequent.
MAX_SHARD_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
# The prefilter counts rows in this many hash buckets per shard. Below MIN_SCREENED_ROWS it is not worth the extra scan.
CELLS_PER_SHARD = 4
MIN_SCREENED_ROWS = 2**19


def _key_hash_expr(keys: Keys) -> str:
    """Return a SQL expression that hashes ``keys``. A hash collision only causes unnecessary salting."""
    return f"xxhash64({', '.join(keys)})"


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _target_shard_size(spark: SparkSession, total: float) -> float:
    """Return the target number of rows per shard.

    Fewer than ``SHARDS_PER_PARTITION`` keys per partition can exceed it, which bounds what the driver collects.
    """
    return max(
        MIN_SHARD_ROWS, total / (_get_shuffle_partitions(spark) * SHARDS_PER_PARTITION)
    )


def _next_power_of_two(minimum: float) -> int:
    return 2 ** max(0, math.ceil(math.log2(minimum)))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that need salting. ``shards`` maps each key hash to its shard count."""

    keys: Keys
    shards: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.shards)

    def _shard_count(self) -> Column:
        """Return the shard count of a row's key. Counts are powers of two, so a few IN lists cover all keys."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in sorted(self.shards.items()):
            hashes_by_count[count].append(f"{key_hash}L")
        cases = (
            f"WHEN {_key_hash_expr(self.keys)} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if self else lit(1)

    def holds(self) -> Column:
        """Return a predicate matching rows with a hot key."""
        return self._shard_count() > 1

    def one_shard(self, spread_by: Sequence[str]) -> Column:
        """Return a row's shard. It depends only on the row's values, so it is deterministic across task retries."""
        return pmod(F.hash(*spread_by), self._shard_count())

    def every_shard(self) -> Column:
        """Return a generator expression that replicates a row to every shard of its key."""
        return explode(sequence(lit(0), self._shard_count() - 1))


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row for each value of ``keys``."""

    table: DataFrame
    keys: Keys


def find_hot_keys(
    df: DataFrame, key_sets: Iterable[Keys], screen: bool = False
) -> dict[Keys, HotKeys]:
    """Find the values of each of ``key_sets`` whose row count exceeds the shard size.

    ``df`` is scanned twice and should be materialized or cached. ``screen`` enables a prefilter that may add a third
    scan. It gives the same result but drops nearly all infrequent values before the shuffle.
    """
    key_sets = list(dict.fromkeys(key_sets))
    shards = [{} for _ in key_sets]
    total = df.count() if key_sets else 0
    shard_size = min(_target_shard_size(df.sparkSession, total), MAX_SHARD_ROWS)
    if total > shard_size:
        key_hashes = df.selectExpr(
            f"posexplode(array({', '.join(map(_key_hash_expr, key_sets))})) AS (key_set, value)"
        )
        if screen and total >= MIN_SCREENED_ROWS:
            key_hashes = _in_overfull_cells(
                key_hashes, math.ceil(CELLS_PER_SHARD * total / shard_size), shard_size
            )
        hot_counts = (
            key_hashes.groupBy("key_set", "value")
            .count()
            .filter(col("count") > shard_size)
        )
        limit = len(key_sets) * max(
            MAX_HOT_KEYS,
            _get_shuffle_partitions(df.sparkSession) * SHARDS_PER_PARTITION,
        )
        for key_set_index, key_hash, count in hot_counts.orderBy(
            desc("count"), "value"
        ).take(limit):
            shards[key_set_index][key_hash] = _next_power_of_two(count / shard_size)
    return {
        keys: HotKeys(keys, shard_counts)
        for keys, shard_counts in zip(key_sets, shards)
    }


def _in_overfull_cells(
    values: DataFrame, cell_count: int, shard_size: float
) -> DataFrame:
    """Keep values in hash buckets with more than ``shard_size`` rows, as only those buckets can contain a hot key."""
    bucket = expr(f"key_set * {cell_count}L + pmod(value, {cell_count})")
    hot_buckets = (
        values.groupBy(bucket).count().filter(col("count") > shard_size).collect()
    )
    return values.filter(bucket.isin([bucket_id for bucket_id, _ in hot_buckets]))


def find_hot_keys_from_counts(counts: DataFrame, keys: Keys) -> HotKeys:
    """Find hot keys from a materialized table with the ``count`` of each value of ``keys``."""
    shard_size = _target_shard_size(
        counts.sparkSession, counts.agg(F.sum("count")).first()[0] or 0
    )
    hot_counts = (
        counts.filter(col("count") > shard_size)
        .selectExpr(_key_hash_expr(keys), "count")
        .collect()
    )
    return HotKeys(
        keys,
        {
            key_hash: _next_power_of_two(count / shard_size)
            for key_hash, count in hot_counts
        },
    )


def join_lookups(
    df: DataFrame,
    lookups: Iterable[Lookup],
    hot_keys: Mapping[Keys, HotKeys],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each lookup to ``df``, salting hot keys. No rows are dropped or duplicated.

    Lookups are joined narrowest first to minimize the columns carried through later shuffles.
    The salt is a hash of the ``spread_by`` columns (all columns by default). They should have high cardinality
    and must be deterministic when recomputed, which a floating-point sum is not.
    """
    spread_by = spread_by or df.columns
    for lookup in sorted(
        lookups, key=lambda lookup: len(lookup.table.columns) - len(lookup.keys)
    ):
        lookup_hot_keys = hot_keys.get(lookup.keys)
        if lookup_hot_keys:
            replicated_df = lookup.table.withColumn(
                "shard", lookup_hot_keys.every_shard()
            )
            salted_df = df.withColumn("shard", lookup_hot_keys.one_shard(spread_by))
            df = salted_df.join(replicated_df, [*lookup.keys, "shard"], "left").drop(
                "shard"
            )
        else:
            df = df.join(lookup.table, list(lookup.keys), "left")
    return df


def skew_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Inner-join two materialized tables whose join keys may be skewed on either or both sides.

    A key's join cost is the product of its row counts. If that exceeds the shard size, the key is split into a grid
    of roughly square blocks: each side is salted across its own shards and replicated to those of the other.
    """
    left_hot_keys, right_hot_keys = _compute_salt_grid(left, right, keys)
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(keys))
    salted_keys = [*keys, "left_shard", "right_shard"]
    left = left.withColumn("left_shard", left_hot_keys.one_shard(left.columns))
    right = right.withColumn("right_shard", right_hot_keys.one_shard(right.columns))
    # An explicit partition count stops Spark from coalescing partitions because their input looks small.
    num_partitions = _get_shuffle_partitions(left.sparkSession)
    left = left.withColumn("right_shard", right_hot_keys.every_shard()).repartition(
        num_partitions, *salted_keys
    )
    right = right.withColumn("left_shard", left_hot_keys.every_shard()).repartition(
        num_partitions, *salted_keys
    )
    return left.join(right, salted_keys).drop("left_shard", "right_shard")


def _compute_salt_grid(
    left: DataFrame, right: DataFrame, keys: Keys
) -> tuple[HotKeys, HotKeys]:
    key_expr = f"{_key_hash_expr(keys)} AS key"
    key_hashes = left.selectExpr(key_expr, "true AS is_left").union(
        right.selectExpr(key_expr, "false AS is_left")
    )
    # Add one to each count so that unmatched rows also contribute to the join cost.
    key_counts = key_hashes.groupBy("key").agg(
        expr("count_if(is_left) + 1D AS height"),
        expr("count_if(NOT is_left) + 1D AS width"),
    )
    join_cost = col("height") * col("width")
    shard_size = _target_shard_size(
        left.sparkSession, key_counts.agg(F.sum(join_cost)).first()[0] or 0
    )
    left_shards, right_shards = {}, {}
    for key_hash, left_count, right_count in key_counts.filter(
        join_cost > shard_size
    ).collect():
        num_blocks = left_count * right_count / shard_size
        num_left_shards = _next_power_of_two(
            min(num_blocks, math.sqrt(num_blocks * left_count / right_count))
        )
        num_right_shards = _next_power_of_two(num_blocks / num_left_shards)
        if num_left_shards > 1:
            left_shards[key_hash] = num_left_shards
        if num_right_shards > 1:
            right_shards[key_hash] = num_right_shards
    return HotKeys(keys, left_shards), HotKeys(keys, right_shards)
