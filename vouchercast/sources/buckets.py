"""Parquet tables bucketed and sorted by a key, so downstream windows, aggregations and joins on it avoid a shuffle.

Each bucket is read by a single task, so rows with hot keys are stored in separate files that can be read in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import StructType

from vouchercast.sources.reports import report_table
from vouchercast.sources.storage import (
    to_absolute_path,
    exists,
    is_complete,
    join_path,
    write_table,
)

_IS_HOT = "is_hot"


@dataclass(frozen=True)
class BucketedRows:
    """A table split into ``ordinary`` rows, which are bucketed by key, and rows with ``hot`` keys, if any."""

    ordinary: DataFrame
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The union of ordinary and hot-key rows, with no partitioning guarantee."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedRows:
        """Apply a filter or projection to both the ordinary and hot-key rows."""
        return BucketedRows(
            func(self.ordinary), None if self.hot is None else func(self.hot)
        )


class BucketedTable:
    """A bucketed table at ``path``. It stores its own layout metadata, so reads need no persistent metastore."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        # The catalog would resolve a relative path against the warehouse directory.
        self._rows = to_absolute_path(spark, join_path(path, "rows"))
        self._layout = join_path(path, "layout")

    def is_complete(self) -> bool:
        """Return whether the table was written successfully."""
        return is_complete(self._spark, self._layout)

    def write(
        self,
        df: DataFrame,
        key: str,
        bucket_count: int,
        is_hot: Column | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df``, overwriting any incomplete table. Joined tables need the same bucket count and hot keys."""
        flagged_df = df.withColumn(_IS_HOT, lit(False) if is_hot is None else is_hot)
        partition_hash = when(col(_IS_HOT), F.hash(*df.columns)).otherwise(F.hash(key))
        writer = flagged_df.repartitionById(
            bucket_count, pmod(partition_hash, lit(bucket_count))
        ).write
        with self._catalog_entry() as table_name:
            writer.bucketBy(bucket_count, key).sortBy(key).saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                [*partition_by, _IS_HOT],
                path=self._rows,
            )
        layout = [(df.schema.toDDL(), key, bucket_count, is_hot is not None)]
        schema = "columns string, key string, bucket_count int, has_hot_keys boolean"
        write_table(report_table(self._spark, layout, schema), self._layout)

    def read(self, partition: Mapping[str, int] | None = None) -> BucketedRows:
        """Read one ``partition``, given as a value per ``partition_by`` column. The result omits those columns."""
        layout, partition = (
            self._spark.read.parquet(self._layout).first(),
            partition or {},
        )
        schema = StructType(
            [
                field
                for field in StructType.fromDDL(layout.columns)
                if field.name not in partition
            ]
        )
        folder = join_path(
            self._rows, *(f"{name}={value}" for name, value in partition.items())
        )
        with self._catalog_entry() as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({layout.key}) SORTED BY ({layout.key}) INTO {layout.bucket_count} BUCKETS
                LOCATION :folder""",
                {"folder": join_path(folder, f"{_IS_HOT}=false")},
            )
            bucketed_df = self._spark.table(table_name)
        hot_folders = [
            path
            for path in [join_path(folder, f"{_IS_HOT}=true")]
            if exists(self._spark, path)
        ]
        hot_df = (
            self._spark.read.schema(schema).parquet(*hot_folders)
            if layout.has_hot_keys
            else None
        )
        return BucketedRows(bucketed_df, hot_df)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
        """
        table_name = f"vouchercast_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
