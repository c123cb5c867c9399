"""The difference between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
SAME = "same"


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of either table, with its new values (NULL if deleted) and ``change_kind``."""
    values = struct(*(name for name in new.columns if name not in keys))
    both = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    before, after = col("old"), col("new")
    kind = (
        when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .when(before == after, SAME)
        .otherwise(UPDATE)
    )
    return both.select(*keys, "new.*", kind.alias("change_kind"))
