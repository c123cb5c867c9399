"""Helpers for comparing results with DuckDB and brute-force references, and for inspecting files and query plans."""

import io
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns. Float keys are rounded and compared last so that rounding error cannot reorder rows."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for field, actual_col, expected_col in zip(
        actual_table.schema,
        _sort_table(actual_table).columns,
        _sort_table(expected_table).columns,
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def assert_matches_sql(actual: pa.Table | DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of running ``query`` on the same input tables."""
    assert_same_rows(actual, run_sql(query, data_dir))


def rank_sum_auc(scores, labels) -> float:
    """Compute the AUC using the Mann-Whitney rank-sum formula."""
    ranks = pd.Series(list(scores)).rank()
    is_positive = pd.Series(list(labels)) == 1
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def read_csv_parts(directory: Path, **options) -> pd.DataFrame:
    """Read all CSV part files in a directory into one pandas DataFrame."""
    parts = [
        part for part in sorted(Path(directory).glob("part-*")) if part.stat().st_size
    ]
    return pd.concat(
        [pd.read_csv(part, float_precision="round_trip", **options) for part in parts],
        ignore_index=True,
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override the shared session's configuration within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
