"""Streaming jobs that ingest log records and raw feed lines into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from vouchercast.concurrency import map_concurrently
from vouchercast.functions.outcomes import (
    REDEMPTION_DAYS,
    days_to_use,
    is_receipt,
    redemption_label,
)
from vouchercast.operators.feeds import (
    ACCEPTED,
    DELIVERY_KEYS,
    REJECTED,
    SKIPPED,
    extract_delivered_receipts,
    validate_lines,
    route_lines,
)
from vouchercast.operators.normalize import parse_store_log
from vouchercast.operators.skew import skew_join
from vouchercast.sources.batch_tables import AppendTable, KeyedTable, by_day
from vouchercast.sources.storage import cached, join_path, resolve_output_path
from vouchercast.sources.tables import FEED_LINES, STORE_LOG, Source, read_table_stream
from vouchercast.streaming.arrivals import append_unseen, read_previous_batches
from vouchercast.streaming.runner import DEFAULT_BATCH_BYTES, process_available_batches

_FILE_KEYS = ("feed", "file_name")
_STATUSES = (SKIPPED, ACCEPTED, REJECTED)


def stream_labelled_receipts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Parse, label and deduplicate incoming store receipts, appending each exactly once."""
    output_path = resolve_output_path(spark, output_dir, "labelled_receipts")
    table = AppendTable(
        spark, join_path(output_path, "receipts"), by_day("date_received")
    )
    receipts = parse_store_log(
        read_table_stream(spark, source, STORE_LOG, batch_bytes)
    ).filter(is_receipt())
    process_available_batches(
        receipts.withColumn("label", redemption_label()),
        output_path,
        partial(append_unseen, table),
    )
    return table.read()


def _merge_file_stats(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy(*_FILE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("line_count", *_STATUSES)),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def _compute_file_stats(validated_lines: DataFrame) -> DataFrame:
    accepted_receipt_date = when(col("status") == ACCEPTED, col("date_received"))
    return validated_lines.groupBy(*_FILE_KEYS).agg(
        count("*").alias("line_count"),
        *(count_if(col("status") == status).alias(status) for status in _STATUSES),
        F.min(accepted_receipt_date).alias("first_received"),
        F.max(accepted_receipt_date).alias("last_received"),
    )


def stream_csv_feed_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Append incoming lines to their feed's table or the quarantine table, and return per-file load statistics."""
    output_path = resolve_output_path(spark, output_dir, "feed_load")
    stats_table = KeyedTable(spark, join_path(output_path, "file_accounts"), _FILE_KEYS)

    def process_batch(batch_id: int, validated_lines: DataFrame) -> None:
        with cached(validated_lines):
            routes = route_lines(validated_lines)
            tables = {
                name: AppendTable(spark, join_path(output_path, name))
                for name in routes
            }
            map_concurrently(
                spark, lambda name: tables[name].append(batch_id, routes[name]), routes
            )
            stats_table.merge(
                batch_id, _compute_file_stats(validated_lines), _merge_file_stats
            )

    process_available_batches(
        validate_lines(read_table_stream(spark, source, FEED_LINES, batch_bytes)),
        output_path,
        process_batch,
    )
    return stats_table.read()


def _match_redemptions(left_lines: DataFrame, right_lines: DataFrame) -> DataFrame:
    """Join unredeemed receipts in ``left_lines`` to redeemed receipts in ``right_lines`` on ``DELIVERY_KEYS``."""
    unredeemed = left_lines.filter("date_used IS NULL").selectExpr(
        *DELIVERY_KEYS, "line_id AS open_line_id", "delivered_at AS announced_at"
    )
    redeemed = right_lines.filter("date_used IS NOT NULL").withColumnRenamed(
        "line_id", "used_line_id"
    )
    return skew_join(unredeemed, redeemed, DELIVERY_KEYS).select(
        "open_line_id",
        "used_line_id",
        *DELIVERY_KEYS,
        "date_used",
        days_to_use().alias("gap"),
        (col("delivered_at") < col("announced_at")).alias("out_of_order"),
    )


def stream_redemption_matching(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Join each unredeemed receipt line to all its redemptions within ``REDEMPTION_DAYS``, in any arrival order.

    A stream-stream join would keep all lines for a hot receipt key in one state partition. Instead,
    lines are stored in a table and each batch is skew-joined to it, spreading hot keys across many tasks.
    """
    output_path = resolve_output_path(spark, output_dir, "redemption_matching")
    lines_table = AppendTable(
        spark, join_path(output_path, "lines"), by_day("date_received")
    )
    pairs_table = AppendTable(spark, join_path(output_path, "pairs"))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        lines_table.append(batch_id, batch_df)
        new_lines = lines_table.read([batch_id])
        matches = _match_redemptions(new_lines, new_lines)
        previous_lines = read_previous_batches(lines_table, batch_id, new_lines)
        if previous_lines is not None:
            matches = matches.union(
                _match_redemptions(new_lines, previous_lines)
            ).union(_match_redemptions(previous_lines, new_lines))
        pairs_table.append(batch_id, matches)

    receipts = extract_delivered_receipts(
        read_table_stream(spark, source, FEED_LINES, batch_bytes)
    )
    candidates = receipts.filter(
        col("date_used").isNull() | (days_to_use() <= REDEMPTION_DAYS)
    )
    process_available_batches(
        candidates.select(*DELIVERY_KEYS, "line_id", "delivered_at", "date_used"),
        output_path,
        process_batch,
    )
    return pairs_table.read()
