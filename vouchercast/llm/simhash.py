"""Group near-duplicate documents using SimHash (Charikar, 2002).

Fingerprints are deduplicated first, then bucketed so that every close pair shares at least one bucket
(Manku et al., 2007). Candidates are compared on bit planes, and only a spanning forest of the matches is emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from vouchercast.llm.batches import slices, align_batches_to_groups
from vouchercast.llm.bit_slices import BITS, to_bit_matrix, find_close_pairs
from vouchercast.llm.components import connected_components, merge_roots
from vouchercast.llm.frames import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    look_up,
    pack_columns,
    settle,
    unpack_columns,
)

_SHINGLES_PER_STEP = 2**16
# Cost model: shuffling one copy of a fingerprint costs as much as comparing it with this many others in its bucket.
_NEIGHBOURS_PER_COPY = 256


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for matching fingerprints of ``shingle_words``-word shingles within Hamming distance ``radius``.

    ``key_parts`` and ``tile_size`` only affect performance. Fingerprints are split into ``radius + key_parts``
    parts and share a bucket if ``key_parts`` of them are equal. Higher values give smaller buckets but replicate
    each fingerprint more. ``key_parts`` is a minimum, which ``sized_for`` raises for a large corpus. A bucket with
    more than ``tile_size`` fingerprints is split into chunks, and each pair of chunks is one unit of work.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    key_parts: int = 2
    tile_size: int = 2**13

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.key_parts, self.tile_size) < 1
            or not 0 <= self.radius <= BITS - self.key_parts
        ):
            raise ValueError(f"Unusable settings: {self}")

    def sized_for(self, fingerprint_count: int) -> SimHashSettings:
        """Return a copy with the ``key_parts`` that minimizes estimated cost for this many distinct fingerprints."""

        def estimate_cost(key_parts: int) -> float:
            part_count = self.radius + key_parts
            expected_bucket_size = fingerprint_count / 2 ** (
                BITS * key_parts / part_count
            )
            return math.comb(part_count, key_parts) * (
                _NEIGHBOURS_PER_COPY + expected_bucket_size
            )

        return replace(
            self,
            key_parts=min(
                range(self.key_parts, BITS - self.radius + 1), key=estimate_cost
            ),
        )

    def bucket_masks(self) -> list[int]:
        """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one."""
        part_count = self.radius + self.key_parts
        part_masks = [
            sum(1 << bit for bit in range(part, BITS, part_count))
            for part in range(part_count)
        ]
        masks = [sum(subset) for subset in combinations(part_masks, self.key_parts)]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint(text: bytes, settings: SimHashSettings) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 shingle hashes, counting duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle size is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(settings.shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLES_PER_STEP]).sum(
            axis=0, dtype=np.int32
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``fingerprint`` (signed), ``component_id`` and ``leads`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its ids are
    null. ``leads`` flags that document as the representative. Null texts and texts with no words have
    fingerprint 0 and are matched like any other.
    """
    fingerprinted = settle(
        select_keyed_texts(documents).mapInArrow(
            partial(_compute_fingerprints, settings),
            f"key {KEY_TYPE}, fingerprint bigint",
        )
    )
    nulls_last = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_fingerprints = settle(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last).alias("leader"))
    )
    edges = find_near_duplicate_edges(
        distinct_fingerprints, settings.sized_for(distinct_fingerprints.count())
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = settle(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = components.groupBy("root").agg(F.min("leader").alias("leader"))
    representative_lookup = look_up(
        components.drop("leader"), representatives, "root", spread_by="fingerprint"
    ).drop("root")
    return look_up(
        fingerprinted, representative_lookup, "fingerprint", spread_by="key"
    ).selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "leader.key.doc_id AS component_id",
        "key = leader.key AS leads",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each near-duplicate group, preserving all columns."""
    representative_keys = settle(
        find_near_duplicate_groups(documents, settings)
        .filter("leads")
        .select("key")
        .distinct()
    )
    deduplicated = pack_columns(documents, key=document_key()).dropDuplicates(["key"])
    return unpack_columns(deduplicated.join(representative_keys, "key"))


def _compute_fingerprints(
    settings: SimHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        fingerprints = np.array(
            [fingerprint(text, settings) for text in batch["text"].to_pylist()],
            np.uint64,
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": fingerprints.view(np.int64)}
        )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same connected components as all close fingerprint pairs."""
    masks = enumerate(settings.bucket_masks())
    buckets = (
        xxhash64(lit(mask_index), col("fingerprint").bitwiseAND(mask))
        for mask_index, mask in masks
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    chunk_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / settings.tile_size).alias("chunk_count")
    )
    tiled = (
        bucketed.join(settle(chunk_counts.filter("chunk_count > 1")), "bucket", "left")
        .fillna(1, ["chunk_count"])
        .selectExpr("*", "pmod(xxhash64(fingerprint), chunk_count) AS chunk")
        .selectExpr("*", "explode(sequence(0, chunk_count - 1)) AS partner")
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS tile",
        )
    )
    by_tile = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return by_tile.mapInArrow(
        partial(_find_spanning_edges, settings.radius), "node bigint, other bigint"
    )


def _find_spanning_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = row_indices = np.arange(len(batch))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64),
            np.searchsorted(tiles, tiles),
            row_indices,
            radius,
        ):
            roots = merge_roots(roots, left, right)
        is_non_root = roots != row_indices
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )
