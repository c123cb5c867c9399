"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from vouchercast.sources.reports import report_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "position",
    "shard",
    "size",
    "score",
    "origin",
    "Copy",
    "host",
    "_range",
    "a b.c",
)


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words without digits, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary)).translate(_DIGITS_TO_LETTERS)
        for _ in range(num_words)
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aebtinosrü")


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs with null, empty, blank, long and unusual texts, and null, duplicate and extreme IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\v\f"),
        (904, "one"),
        (905, "Two WORDS"),
        (
            906,
            "ÄÖÜ äöü joined 😀 漢字 \x00 nul\x1f <|endoftext|> it's  # | <b>\r\n\r\nend ",
        ),
        (907, prose(907, 30_000)),
        (908, "x" * 70_000),
        (909, prose(909, 60)),
        (909, prose(909, 60)),
        (909, prose(910, 60)),
        (None, prose(911, 60)),
        (None, prose(909, 60)),
        (-(2**63), prose(912, 60)),
        (2**63 - 1, prose(912, 60)),
    ]


def make_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(id, text[, lang[, source]])`` tuples, adding the conflicting columns."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return with_conflicting_columns(
        report_table(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` that ``df`` does not already have."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def spark_hash(*values: bytes | int | None, seed: int = 42) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer. Integers are hashed as ``bigint``."""
    for value in values:
        if value is not None:
            seed = xxh64_intdigest(
                (
                    value
                    if isinstance(value, bytes)
                    else (value % 2**64).to_bytes(8, "little")
                ),
                seed,
            )
    return seed
