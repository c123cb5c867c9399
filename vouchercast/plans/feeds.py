"""Jobs that ingest raw CSV feed lines."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when

from vouchercast.concurrency import map_concurrently
from vouchercast.functions.outcomes import redemption_label
from vouchercast.operators.feeds import (
    DELIVERY_KEYS,
    FEED_FIELDS,
    QUARANTINE,
    REJECTED,
    TYPED_COLUMNS,
    extract_delivered_receipts,
    validate_lines,
    filter_rejected_lines,
    route_lines,
    winning_lines,
)
from vouchercast.sources.batch_tables import KeyedTable, by_day
from vouchercast.sources.storage import (
    join_path,
    resolve_output_path,
    stage,
    write_table,
)
from vouchercast.sources.tables import FEED_LINES, Source, read_table


def load_csv_feeds(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines into one typed table per feed, quarantine invalid lines, and return the loaded rows.

    In the result, missing numbers are -1 and fields outside the schema of the line's feed are NULL.
    """
    folder = resolve_output_path(spark, output_dir, "feeds")
    validated_df = validate_lines(read_table(spark, source, FEED_LINES))
    # Raw text is most of the data volume, so keep it only for quarantined lines.
    routes = route_lines(
        stage(
            validated_df.withColumn(
                "line_text",
                when(validated_df.status == REJECTED, validated_df.line_text),
            )
        )
    )
    tables = map_concurrently(
        spark, lambda name: write_table(routes[name], join_path(folder, name)), routes
    )
    feed_dfs = (
        table.withColumn("feed", lit(name))
        for name, table in zip(routes, tables)
        if name in FEED_FIELDS
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    )
    return combined_df.select("line_id", "feed", *TYPED_COLUMNS)


def csv_feed_quarantine(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write rejected lines to the quarantine table, with the rejection reason and the first invalid field."""
    rejected_df = filter_rejected_lines(
        validate_lines(read_table(spark, source, FEED_LINES))
    )
    return write_table(
        rejected_df,
        join_path(resolve_output_path(spark, output_dir, "feeds"), QUARANTINE),
    )


def merge_deliveries(table: KeyedTable, receipts: DataFrame) -> None:
    """Upsert one batch of delivered receipts, inserting new rows and updating the rows it supersedes."""
    table.merge(
        table.next_batch_id(),
        winning_lines(receipts.withColumn("label", redemption_label())),
        winning_lines,
    )


def receipt_state_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current, labelled row per receipt by upserting the store feed in one batch per delivery month.

    The feed sends a receipt and later resends it with its redemption or a correction, and these lines
    can arrive out of order. ``winning_lines`` determines which line takes precedence.
    """
    path = resolve_output_path(spark, output_dir, "receipt_state")
    table = KeyedTable(
        spark, path, DELIVERY_KEYS, part=by_day("trunc(date_received, 'month')")
    )
    receipts = extract_delivered_receipts(read_table(spark, source, FEED_LINES))
    delivery_month = trunc("delivered_at", "month").cast("string")
    staged_df = stage(
        receipts.withColumn("month", delivery_month), partition_by=["month"]
    )
    months = sorted(
        month for (month,) in staged_df.select("month").distinct().collect()
    )
    # If there are no deliveries, merge one empty batch so the table is still created.
    for month in months or [None]:
        merge_deliveries(table, staged_df.filter(col("month") == month).drop("month"))
    value_columns = (
        "line_id",
        "discount_rate",
        "min_spend",
        "distance",
        "date_used",
        "label",
    )
    return table.read().select(*DELIVERY_KEYS, *value_columns)
