"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchercast.llm.batches import RECORDS_PER_CHUNK, iter_records
from vouchercast.operators.skew import Lookup, join_lookups, find_hot_keys
from vouchercast.sources.storage import join_path, create_scratch_folder

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def document_key() -> Column:
    """Return the key that identifies a document. It is a struct, so joins match even when ``doc_id`` is null."""
    # Use the exact type the key has once stored, so that joins need no cast and can reuse an existing partitioning.
    return struct("doc_id", xxhash64(utf8_bytes("text"))).cast(KEY_TYPE)


def utf8_bytes(column_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name), lit("")).cast("binary")


def select_keyed_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each document's ``key``, its ``text`` as bytes, and any ``extra_columns``."""
    return documents.select(
        document_key().alias("key"), utf8_bytes("text").alias("text"), *extra_columns
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(rows: DataFrame, id_column: str) -> DataFrame:
    """Distribute the work units numbered by ``id_column`` evenly across partitions, keeping each unit contiguous."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), col(id_column)
    ).sortWithinPartitions(id_column)


def map_records(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's rows as dicts. Output fields that are not in ``schema`` are dropped."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in batched(transform(iter_records(batches)), RECORDS_PER_CHUNK)
        )

    return rows.mapInArrow(transform_batches, spark_schema)


def pack_columns(rows: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so their names cannot collide with the added ``helper_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items()),
    )


def unpack_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``extra_columns``, replacing any of the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(col("row").getField(name).alias(name) for name in field_names), *extra_columns
    )


def exclude_keys(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the ``key`` column of ``excluded``, preserving all columns."""
    excluded_keys = settle(excluded.select("key").distinct())
    return unpack_columns(
        pack_columns(documents, key=document_key()).join(
            excluded_keys, "key", "left_anti"
        )
    )


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, spreading hot keys across partitions by ``spread_by``.

    Hot key detection makes an extra pass over ``rows``, so it should be cheap to recompute.
    """
    return join_lookups(
        rows, [Lookup(table, (key,))], find_hot_keys(rows, [(key,)]), [spread_by]
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(
    rows: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table at ``path`` (default: the shared scratch folder) and read it back.

    The table survives executor loss. The upstream shuffle files are no longer needed and are deleted immediately,
    so a multi-step pipeline needs only as much shuffle disk space as its largest step.
    """
    spark = rows.sparkSession
    path = path or join_path(create_scratch_folder(spark), "rows")
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
