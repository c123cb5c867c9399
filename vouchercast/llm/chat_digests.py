"""Round-trip digests of formatted conversations, used to verify that formatting neither drops nor adds content."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from vouchercast.llm.chat import extract_masked_texts, parse_turns

_KEY_COLUMNS = ("tree_id", "path_rank")
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def compute_digests(conversations_df: DataFrame) -> DataFrame:
    """Compute one digest row per ``tree_id`` and ``path_rank`` using only the ``formatted`` texts and loss masks.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` code points selected by the loss mask. Both use unescaped text. ``formatted_chars``
    includes the turn delimiters.
    """
    formatted = col("formatted")
    turn_texts = transform(
        "parsed", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts_df = conversations_df.withColumns(
        {
            "parsed": parse_turns(formatted),
            "loss": array_join(extract_masked_texts(formatted, col("loss_mask")), ""),
        }
    ).withColumns(
        {
            "turns": array_join(turn_texts, ""),
            "n_turns": size("parsed").cast("bigint"),
            "loss_chars": length("loss").cast("bigint"),
            "formatted_chars": length(formatted).cast("bigint"),
        }
    )
    single_part_df = parts_df.where("n_parts = 1").select(
        *_KEY_COLUMNS,
        *_COUNT_COLUMNS,
        *(sha2(name, 256).alias(name) for name in _TEXT_COLUMNS),
    )
    sorted_parts_df = (
        parts_df.where("n_parts > 1")
        .repartition(*_KEY_COLUMNS)
        .sortWithinPartitions(*_KEY_COLUMNS, "part")
    )
    digest_partition = partial(_stream_digests, to_arrow_schema(single_part_df.schema))
    multi_part_df = sorted_parts_df.select(single_part_df.columns).mapInArrow(
        digest_partition, single_part_df.schema
    )
    return single_part_df.union(multi_part_df).withColumnsRenamed(
        {name: f"{name}_sha256" for name in _TEXT_COLUMNS}
    )


def _stream_digests(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's parts in order without buffering them, since partial SHA-256 hashes cannot be merged."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for keys, conversation_parts in groupby(parts, itemgetter(*_KEY_COLUMNS)):
        counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: sha256() for name in _TEXT_COLUMNS
        }
        for part in conversation_parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
            for name in _TEXT_COLUMNS:
                hashers[name].update(part[name].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_KEY_COLUMNS, keys)) | counts | digests], schema
        )
