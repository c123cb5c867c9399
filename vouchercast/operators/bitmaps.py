"""Exact, mergeable distinct counts using sparse bitmaps of integers.

A bitmap is stored as rows of ``word_no`` and ``word``, whose 64 bits represent integers starting at ``64 * word_no``.
Union is a bitwise OR, which combines on the map side, and a large bitmap's words spread across all tasks. Spark's
``bitmap_construct_agg`` takes 4 KiB per bucket, which for one day's sparse user ids would be 4 KiB per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, lit, when


def to_bitmaps(df: DataFrame, value_col: str) -> DataFrame:
    """Replace ``value_col`` with a single-element bitmap, or an empty bitmap if the value is NULL."""
    word_exprs = {
        "word_no": f"shiftright(bigint({value_col}), 6)",
        "word": f"shiftleft(1L, int({value_col} & 63))",
    }
    return df.withColumns(
        {name: F.expr(expr) for name, expr in word_exprs.items()}
    ).drop(value_col)


def union_bitmaps(
    bitmaps_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Union the bitmaps for each key, summing ``sum_cols`` per word."""
    sums = (F.sum(name).alias(name) for name in sum_cols)
    return bitmaps_df.groupBy(*keys, "word_no").agg(bit_or("word").alias("word"), *sums)


def subtract_bitmaps(
    bitmaps_df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract ``excluded_df`` from each key's merged bitmap and drop empty words. Keys must not be NULL."""
    join_keys = [*keys, "word_no"]
    # Semi-join first so that Spark can broadcast a few bitmaps instead of shuffling the many excluded ones.
    mask_df = union_bitmaps(
        excluded_df.join(bitmaps_df, join_keys, "left_semi"), keys
    ).withColumnRenamed("word", "known")
    remaining_df = bitmaps_df.join(mask_df, join_keys, "left").withColumn(
        "word", F.expr("word & ~coalesce(known, 0L)")
    )
    return remaining_df.filter("word <> 0").select(*bitmaps_df.columns)


def cardinality(condition: Column) -> Column:
    """Return an aggregate that counts the set bits in the words of a merged bitmap that match ``condition``."""
    return coalesce(F.sum(when(condition, bit_count("word"))), lit(0))
