"""Deduplication of a micro-batch against previous batches.

Detecting arbitrarily late duplicates requires the full row history. A state store would hold a second copy
of the whole log, load all of it on every job start, and shuffle all duplicates of a row to one task.
The stored table already has that history, and a batch only needs to read the days it affects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vouchercast.operators.bitmaps import union_bitmaps, subtract_bitmaps
from vouchercast.sources.batch_tables import AppendTable


def read_previous_batches(
    table: AppendTable, batch_id: int, batch_df: DataFrame
) -> DataFrame | None:
    """Read previous batches' rows from the partitions affected by ``batch_df``. Return None for the first batch."""
    previous_batch_ids = [
        stored_id for stored_id in table.batch_ids() if stored_id < batch_id
    ]
    return (
        table.read(previous_batch_ids, table.parts_of(batch_df))
        if previous_batch_ids
        else None
    )


def append_unseen(table: AppendTable, batch_id: int, rows: DataFrame) -> None:
    """Deduplicate ``rows`` and append those not written by a previous batch, using null-safe equality."""
    new_df = rows.distinct()
    existing_df = read_previous_batches(table, batch_id, rows)
    if existing_df is not None:
        # Semi-joining to find duplicates first lets Spark broadcast a small batch instead of shuffling stored rows.
        new_df = _join_on_all_columns(
            new_df, _join_on_all_columns(existing_df, new_df, "left_semi"), "left_anti"
        )
    table.append(batch_id, new_df)


def append_unseen_members(
    table: AppendTable, batch_id: int, bitmaps: DataFrame, keys: Sequence[str]
) -> None:
    """Append only new bitmap members. A key's stored bitmaps are disjoint, so their cardinalities can be summed."""
    merged_df = union_bitmaps(bitmaps, keys)
    existing_df = read_previous_batches(table, batch_id, bitmaps)
    table.append(
        batch_id,
        (
            merged_df
            if existing_df is None
            else subtract_bitmaps(merged_df, existing_df, keys)
        ),
    )


def _join_on_all_columns(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    join_condition = expr(
        " AND ".join(f"a.{name} <=> b.{name}" for name in left.columns)
    )
    return left.alias("a").join(right.alias("b"), join_condition, how)
