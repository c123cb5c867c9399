"""Path utilities and DataFrame writers for the cluster's shared file system.

All paths go through the Hadoop FileSystem API, so they may be on HDFS, an object store or, in
local mode, the local disk.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# Resuming a job relies on the success marker, so enable it even if the cluster disables it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *segments)


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.isFile(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the file system scheme."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves to the same location on every node."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents if they do not exist."""
    file_system, hadoop_path = _get_file_system(spark, path)
    file_system.mkdirs(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed. A partial write leaves no success marker."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a glob pattern, which may use ``*`` and ``{a,b}``."""
    file_system, hadoop_pattern = _get_file_system(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_pattern) or []
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder`` from a single listing, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def bytes_below(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _get_file_system(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def claim_folder(spark: SparkSession, folder: str, kind: str, owner: str) -> None:
    """Claim ``folder`` for ``owner``; raise ``ValueError`` if it already has a different owner of this ``kind``.

    Ownership is encoded in the name of an empty marker folder, so it cannot be partially written.
    """
    marker_name = f"_{kind}-{hashlib.sha256(owner.encode()).hexdigest()[:16]}"
    existing_markers = [
        posixpath.basename(path)
        for path in glob_paths(spark, join_path(folder, f"_{kind}-*"))
    ]
    if existing_markers and existing_markers != [marker_name]:
        raise ValueError(
            f"{folder} belongs to another {kind} than {owner}; use a new folder"
        )
    make_folder(spark, join_path(folder, marker_name))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if none is set.

    The folder must be configured except in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vouchercast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return join_path(
        get_shared_folder(spark), "vouchercast", f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return str(output_dir)
    folder = _unique_folder_path(spark, "output")
    log.info("Results go to %s", folder)
    return folder


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the output ``name``. Jobs write only to these subpaths, never to the output root."""
    return join_path(resolve_output_folder(spark, output_dir), name)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder for intermediate data that is deleted when the application exits."""
    folder = _unique_folder_path(spark, "scratch")
    file_system, hadoop_path = _get_file_system(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary scratch folder and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _get_file_system(spark, folder)
        file_system.delete(hadoop_path, True)


def delete_checkpoint(rdd: RDD) -> None:
    """Delete the checkpoint files this application wrote for ``rdd``. Call only once nothing depends on them."""
    file_system, hadoop_path = _get_file_system(
        SparkSession.active(), rdd.getCheckpointFile()
    )
    file_system.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing output, and return the written table."""
    writer = rows.write.options(
        partitionOverwriteMode="static", **_SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def write_if_changed(rows: DataFrame, path: str) -> None:
    """Call ``write_table`` unless ``path`` already holds a complete table with identical rows."""
    if is_complete(rows.sparkSession, path):
        existing_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        if (
            existing_df.count() == rows.count()
            and not rows.exceptAll(existing_df).head()
        ):
            return
    write_table(rows, path)


def write_csv(rows: DataFrame, path: str, header: bool = False) -> None:
    """Write ``rows`` as a folder of CSV part files, overwriting any existing output."""
    rows.write.options(**_SUCCESS_MARKER_OPTIONS).csv(
        path, mode="overwrite", header=header
    )


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a scratch table for reuse by multiple readers.

    Unlike a cache, the scratch table survives executor loss, truncates the lineage and lets each reader
    scan only the columns it needs.
    """
    return write_table(
        rows, join_path(create_scratch_folder(rows.sparkSession), "rows"), partition_by
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
