"""A dataset build that checkpoints each stage so a later run can resume it."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from vouchercast.concurrency import map_concurrently
from vouchercast.features.dataset import build_datasets, select_splits
from vouchercast.features.definition import USER
from vouchercast.operators.skew import HotKeys, find_hot_keys
from vouchercast.operators.slices import SPLIT, STANDARD_SPLITS, Split
from vouchercast.plans.inputs import get_source_tables, read_slices, read_web_actions
from vouchercast.sources.buckets import BucketedRows, BucketedTable
from vouchercast.sources.reports import report_table
from vouchercast.sources.sizing import sized_for, get_session_for_tasks
from vouchercast.sources.storage import (
    is_complete,
    join_path,
    resolve_output_folder,
    write_table,
)
from vouchercast.sources.tables import Source, read_table

log = logging.getLogger(__name__)

CALENDAR_STAGE = "calendar"
LAYOUT_STAGE = "user_layout"
WEB_STAGE = "web_actions"
SLICES_STAGE = "slices"

_SPLIT_INDEX = "split_place"
# Partition columns for each stage that is written as a bucketed table.
_BUCKETED_STAGES = {WEB_STAGE: (), SLICES_STAGE: (_SPLIT_INDEX,)}

# One column per feature group, summed to reconcile two builds.
CONTROL_TOTAL_COLUMNS = (
    "u_receipts",
    "m_users",
    "c_positive",
    "um_redeemed",
    "wu_receipts",
    "first_of_user",
    "o_actions",
)


def dataset_stage_name(split: Split) -> str:
    """Return the name of the dataset stage for ``split``."""
    return f"{split.name}_dataset"


class StagedBuild:
    """Checkpoints the normalized web log, the slices and each dataset as separate tables under ``folder``.

    A stage is complete once its table is fully written. Completed stages are not revalidated, so a
    folder is tied to one snapshot of the logs. Resuming with different splits raises an error.

    The web log and the slices share the same sorted bucketing by user, so computing user features never reshuffles
    them, regardless of which run builds the dataset or how many shuffle partitions it uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        splits: Sequence[Split] = STANDARD_SPLITS,
    ) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder
        self.splits = splits

    def run(self, only: Sequence[Split] | None = None) -> list[str]:
        """Compute the pending stages for all splits, or for those in ``only``, and return the computed stage names."""
        split_definitions = sorted((repr(split),) for split in self.splits)
        computed_stages = self._finish(
            {
                CALENDAR_STAGE: partial(
                    report_table, self.spark, split_definitions, "split string"
                )
            }
        )
        if sorted(self.read(CALENDAR_STAGE).collect()) != split_definitions:
            raise ValueError(f"{self.folder} holds a build with other splits")
        computed_stages += self._finish({LAYOUT_STAGE: self._user_layout})
        self.spark = get_session_for_tasks(
            self.spark, self.read(LAYOUT_STAGE).first().bucket_count
        )
        load_web_actions = partial(read_web_actions, self.spark, self.source)
        computed_stages += self._finish(
            {WEB_STAGE: load_web_actions, SLICES_STAGE: self._numbered_slices}
        )
        selected_splits = (
            self.splits
            if only is None
            else [split for split in self.splits if split in only]
        )
        return computed_stages + self._finish(
            {
                dataset_stage_name(split): partial(self._dataset, split)
                for split in selected_splits
            }
        )

    def path(self, stage: str) -> str:
        """Return the storage path of a stage."""
        return join_path(self.folder, "stages", stage)

    def read(self, stage: str) -> DataFrame:
        """Read the table of a completed, non-bucketed stage."""
        if not is_complete(self.spark, self.path(stage)):
            raise FileNotFoundError(f"Stage {stage} is not finished")
        return self.spark.read.parquet(self.path(stage))

    def web_actions(self) -> BucketedRows:
        """Read the checkpointed web log."""
        return self._bucketed(WEB_STAGE).read()

    def slices(self, split: Split) -> BucketedRows:
        """Read the checkpointed history and label slices of ``split``."""
        return self._bucketed(SLICES_STAGE).read(
            {_SPLIT_INDEX: self._split_names().index(split.name) + 1}
        )

    def control_totals(self) -> DataFrame:
        """Return one row of counts and sums for each checkpointed dataset."""
        return reduce(DataFrame.unionByName, map(self._totals, self.splits))

    def _finish(
        self, stage_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> list[str]:
        pending_stages = [
            name for name in stage_builders if not self._is_finished(name)
        ]
        map_concurrently(
            self.spark,
            lambda name: self._save(name, stage_builders[name]()),
            pending_stages,
        )
        return pending_stages

    def _is_finished(self, stage: str) -> bool:
        return (
            self._bucketed(stage).is_complete()
            if stage in _BUCKETED_STAGES
            else is_complete(self.spark, self.path(stage))
        )

    def _save(self, stage: str, df: DataFrame) -> None:
        log.info("Computing the stage %s", stage)
        if stage not in _BUCKETED_STAGES:
            write_table(df, self.path(stage))
            return
        layout = self.read(LAYOUT_STAGE).first()
        is_hot_key = (
            HotKeys(USER, layout.hot_users).holds() if layout.hot_users else None
        )
        self._bucketed(stage).write(
            df, *USER, layout.bucket_count, is_hot_key, _BUCKETED_STAGES[stage]
        )

    def _bucketed(self, stage: str) -> BucketedTable:
        return BucketedTable(self.spark, self.path(stage))

    def _user_layout(self) -> DataFrame:
        """Compute the layout both bucketed stages must share: the bucket count and the hot user keys from any log."""
        tables = get_source_tables(self.splits)
        spark = sized_for(self.spark, self.source, *tables)
        log_dfs = [read_table(spark, self.source, table) for table in tables]
        hot_user_shards = map_concurrently(
            spark, lambda df: find_hot_keys(df, [USER])[USER].shards, log_dfs
        )
        layout = int(spark.conf.get("spark.sql.shuffle.partitions")), reduce(
            operator.or_, hot_user_shards
        )
        return report_table(
            self.spark, [layout], "bucket_count int, hot_users map<bigint, bigint>"
        )

    def _split_names(self) -> list[str]:
        return sorted(split.name for split in self.splits)

    def _numbered_slices(self) -> DataFrame:
        """Read the slices with a numeric split index to partition by, since split names may not be path-safe."""
        split_index = array_position(lit(self._split_names()), col(SPLIT))
        return read_slices(self.spark, self.source, self.splits).withColumn(
            _SPLIT_INDEX, split_index
        )

    def _dataset(self, split: Split) -> DataFrame:
        return select_splits(
            build_datasets(self.slices(split), self.web_actions(), [split]), split
        )

    def _totals(self, split: Split) -> DataFrame:
        positive_count = (
            lit(None).cast("bigint") if split.scoring else count_if(col("label") == 1)
        )
        return self.read(dataset_stage_name(split)).agg(
            lit(split.name).alias(SPLIT),
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            positive_count.alias("positives"),
            *(
                coalesce(F.sum(name), lit(0)).alias(f"sum_{name}")
                for name in CONTROL_TOTAL_COLUMNS
            ),
        )


def resumable_dataset_build(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    splits: Sequence[Split] = STANDARD_SPLITS,
) -> DataFrame:
    """Build all datasets in two runs that share only an output folder, and return control totals.

    The first run stops once the first dataset is written, at which point training on it could begin.
    The second run resumes from the completed stages and builds the remaining datasets.
    """
    folder = resolve_output_folder(spark, output_dir)
    StagedBuild(spark, source, folder, splits).run(only=splits[:1])
    resumed_build = StagedBuild(spark, source, folder, splits)
    resumed_build.run()
    return resumed_build.control_totals()
