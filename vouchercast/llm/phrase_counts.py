"""Exact counts of all frequent phrases, using a word-level suffix tree truncated at the maximum phrase length.

The full tree is never materialized. ``prefix_groups`` partitions it by prefix, each suffix is shuffled to its
prefix's group, and each group builds its subtrees independently. A phrase is a node whose count is the sum of its
leaf counts. Only nodes above the partitioning prefixes span multiple groups; their counts are aggregated afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from vouchercast.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    flatten_binary_array,
    hash_texts,
    iter_records,
    find_runs,
    mix64,
    slices,
    with_trailing_space,
)
from vouchercast.llm.frames import (
    repartition_evenly,
    settle,
    get_shuffle_partitions,
    total_text_bytes,
    utf8_bytes,
)
from vouchercast.llm.prefix_groups import PrefixPlan, plan_groups

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

SEGMENT_BYTES = 2**21
# Enough cells (hash buckets) per group to balance the group sizes.
CELLS_PER_GROUP = 64
BYTES_PER_WORD = 5
# Maximum fan-in when aggregating the per-task cell size vectors.
VECTORS_PER_SUM = 16
# Suffixes are shuffled in blocks. Limiting the fan-out of each shuffle keeps the blocks large.
MAX_FAN_OUT = 1024
# A group merges duplicate suffixes whenever it has buffered this many blocks.
BLOCKS_PER_MERGE = 2**12

# Replaces every delimiter and pads suffixes that end at one.
_END_MARKER = b"."
_NORMALIZE_DELIMITERS = bytes.maketrans(
    PHRASE_DELIMITERS, _END_MARKER * len(PHRASE_DELIMITERS)
)
_BLOCKS_SCHEMA = "group int, langs array<string>, words binary, numbers binary"
_BLOCKS_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "langs": pa.list_(pa.string()),
        "words": pa.binary(),
        "numbers": pa.binary(),
    }
)
_NODES_SCHEMA = "lang string, phrase binary, n_words int, count bigint"


def count_phrases(
    documents: DataFrame, max_words: int, min_count: int, suffixes_per_group: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` (bytes), ``n_words`` and ``count`` for phrases seen at least ``min_count`` times.

    Texts are ASCII-lowercased, split into fragments on ``PHRASE_DELIMITERS``, then tokenized on spaces and tabs.
    A phrase is up to ``max_words`` consecutive words of a fragment, joined by spaces. Counts include overlapping
    occurrences and duplicate rows. The empty phrase holds the total word count of its language. Null languages map to
    ``UNKNOWN_LANGUAGE``. Each task holds the subtrees of about ``suffixes_per_group`` suffixes at a time.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(language.alias("lang"), utf8_bytes("text").alias("text"))
    cell_count = CELLS_PER_GROUP * max(
        num_partitions,
        total_text_bytes(documents) // (BYTES_PER_WORD * suffixes_per_group),
    )
    plan = plan_groups(
        partial(_count_longest_prefixes, texts),
        cell_count,
        max_words,
        suffixes_per_group,
        num_partitions,
    )
    nodes = _shuffle_to_groups(texts, plan, max_words).mapInArrow(
        partial(_build_subtrees, max_words, min_count), _NODES_SCHEMA
    )
    totals = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return settle(totals.filter(col("count") >= min_count))


@dataclass(frozen=True)
class _Suffixes:
    """Dictionary-encoded suffixes. Each column of ``paths`` is one suffix: an index into ``langs``, then word IDs."""

    langs: Sequence[str]
    vocabulary: pa.Array
    paths: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, depth: int) -> _Suffixes:
        """Extract the suffix starting at each word, truncated or padded to ``depth`` words."""
        normalized = [
            (text + _END_MARKER).lower().translate(_NORMALIZE_DELIMITERS)
            for text in batch["text"].to_pylist()
        ]
        words = TokenizedTexts.split(
            [text.replace(_END_MARKER, b" %b " % _END_MARKER) for text in normalized],
            b" \t",
        )
        langs = batch["lang"].dictionary_encode()
        end_id = _find_end_marker_id(words.vocabulary)
        positions = np.flatnonzero(words.ids != end_id)
        paths = [np.repeat(langs.indices.to_numpy(), words.counts).take(positions)]
        for _ in range(depth):
            paths.append(words.ids.take(positions))
            positions += paths[-1] != end_id
        return cls(langs.dictionary.to_pylist(), words.vocabulary, np.array(paths))

    @classmethod
    def of_blocks(
        cls, blocks: Sequence[dict], depth: int
    ) -> tuple[_Suffixes, np.ndarray, np.ndarray]:
        """Deserialize the output of ``as_blocks`` into suffixes, counts and prefix lengths."""
        texts = pa.array(
            [zstandard.decompress(block["words"])[:-1] for block in blocks],
            pa.large_binary(),
        )
        words = pc.split_pattern(texts, b" ").flatten().dictionary_encode()
        lang_to_id = {}
        metadata = []
        for block in blocks:
            block_metadata = np.frombuffer(
                zstandard.decompress(block["numbers"]), np.int64
            ).reshape(3, -1)
            lang_id_map = np.array(
                [
                    lang_to_id.setdefault(lang, len(lang_to_id))
                    for lang in block["langs"]
                ]
            )
            metadata.append([lang_id_map.take(block_metadata[0]), *block_metadata[1:]])
        lang_ids, counts, prefix_lengths = np.hstack(metadata)
        paths = np.vstack(
            [lang_ids.astype(np.int32), words.indices.to_numpy().reshape(-1, depth).T]
        )
        return cls(list(lang_to_id), words.dictionary, paths), counts, prefix_lengths

    def prefix_hashes(self) -> np.ndarray:
        """Hash each suffix's language and leading words, returning one row per prefix length."""
        word_hashes = hash_texts(self.vocabulary)
        hashes = [hash_texts(pa.array(self.langs)).take(self.paths[0])]
        for ids in self.paths[1:]:
            hashes.append(mix64(hashes[-1] + word_hashes.take(ids)))
        return np.array(hashes[1:])

    def as_blocks(
        self,
        hashes: np.ndarray,
        groups: np.ndarray,
        counts: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> list[dict]:
        """Serialize to one compressed row per group, sorting by ``hashes`` to merge duplicate suffixes."""
        order = np.argsort(
            groups.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
        )
        paths = self.paths.take(order, axis=1)
        run_starts = np.flatnonzero(
            np.append(True, (paths[:, 1:] != paths[:, :-1]).any(axis=0))
        )
        paths, groups, padded_vocab = (
            paths.take(run_starts, axis=1),
            groups[order[run_starts]],
            with_trailing_space(self.vocabulary),
        )
        metadata = np.array(
            [
                paths[0],
                np.add.reduceat(counts[order], run_starts),
                prefix_lengths[order[run_starts]],
            ],
            np.int64,
        )
        return [
            {
                "group": groups[run.start],
                "langs": self.langs,
                "words": zstandard.compress(
                    flatten_binary_array(padded_vocab.take(paths[1:, run].T.ravel()))[
                        0
                    ],
                    1,
                ),
                "numbers": zstandard.compress(metadata[:, run].tobytes(), 1),
            }
            for run in find_runs(groups)
        ]

    def as_nodes(
        self, indices: np.ndarray, n_words: int, totals: np.ndarray
    ) -> pa.RecordBatch:
        """Build phrase records from the first ``n_words`` words of the suffixes at ``indices``."""
        words = [
            self.vocabulary.take(ids.take(indices))
            for ids in self.paths[1 : n_words + 1]
        ]
        empty_phrases = to_binary_array(b"", np.zeros(len(indices) + 1, np.int64))
        phrases = pc.binary_join_element_wise(
            *words or [empty_phrases], pa.scalar(b" ", pa.large_binary())
        )
        return pa.record_batch(
            {
                "lang": pa.array(self.langs).take(self.paths[0].take(indices)),
                "phrase": phrases.cast(pa.binary()),
                "n_words": np.full(len(indices), n_words, np.int32),
                "count": totals,
            }
        )


def _find_end_marker_id(vocabulary: pa.Array) -> int:
    return pc.index(vocabulary, _END_MARKER).as_py()


def _count_longest_prefixes(texts: DataFrame, plan: PrefixPlan) -> np.ndarray:
    """Count suffixes per cell at the plan's deepest level by tree-aggregating one compressed vector per task."""
    vectors = texts.mapInArrow(partial(_count_cells, plan), "sizes binary").rdd
    depth = max(
        1, math.ceil(math.log(max(vectors.getNumPartitions(), 1), VECTORS_PER_SUM))
    )
    sizes = vectors.map(
        lambda row: np.frombuffer(zstandard.decompress(row.sizes), np.int64)
    )
    return sizes.treeAggregate(0, np.add, np.add, depth) + np.zeros(
        plan.extended.shape[1], np.int64
    )


def _count_cells(
    plan: PrefixPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    depth, cell_count = plan.extended.shape
    sizes = np.zeros(cell_count, np.int64)
    for batch in slices(batches, "text"):
        levels, cells = plan.locate(_Suffixes.of_texts(batch, depth).prefix_hashes())
        np.add.at(sizes, cells[levels == depth - 1], 1)
    yield pa.record_batch({"sizes": [zstandard.compress(sizes.tobytes(), 1)]})


def _shuffle_to_groups(texts: DataFrame, plan: PrefixPlan, depth: int) -> DataFrame:
    """Partition suffixes by group, using multiple shuffles if there are more than ``MAX_FAN_OUT`` groups.

    Each shuffle only targets the correct range of ``stride`` groups; any group in that range can forward the suffixes.
    """
    num_hops = max(1, math.ceil(math.log(plan.group_count, MAX_FAN_OUT)))
    first_stride, *later_strides = (
        MAX_FAN_OUT**hop for hop in reversed(range(num_hops))
    )
    # Sort deterministically so a retried task produces the same segments and picks the same intermediate groups.
    texts = (
        texts.sortWithinPartitions(xxhash64("lang", "text")) if later_strides else texts
    )
    blocks = repartition_evenly(
        texts.mapInArrow(
            partial(_route_suffixes, plan, depth, first_stride), _BLOCKS_SCHEMA
        ),
        "group",
    )
    for stride in later_strides:
        blocks = repartition_evenly(
            blocks.mapInArrow(
                partial(_forward_suffixes, plan, depth, stride), _BLOCKS_SCHEMA
            ),
            "group",
        )
    return blocks


def _route_suffixes(
    plan: PrefixPlan, depth: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SEGMENT_BYTES):
        suffixes = _Suffixes.of_texts(batch, depth)
        if suffixes.paths.size:
            yield _build_routed_blocks(
                plan, stride, suffixes, np.ones(suffixes.paths.shape[1], np.int64)
            )


def _forward_suffixes(
    plan: PrefixPlan, depth: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _build_routed_blocks(plan, stride, suffixes, counts)
        for suffixes, counts, _ in _read_suffix_groups(batches, depth)
    )


def _build_routed_blocks(
    plan: PrefixPlan, stride: int, suffixes: _Suffixes, counts: np.ndarray
) -> pa.RecordBatch:
    hashes = suffixes.prefix_hashes()
    groups, prefix_lengths = plan.assign(hashes)
    target_groups = (
        groups // stride * stride + int(hashes[-1] @ counts.view(np.uint64)) % stride
    )
    return pa.RecordBatch.from_pylist(
        suffixes.as_blocks(hashes[-1], target_groups, counts, prefix_lengths),
        _BLOCKS_ARROW_SCHEMA,
    )


def _read_suffix_groups(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[tuple[_Suffixes, np.ndarray, np.ndarray]]:
    for _, blocks in groupby(iter_records(batches), itemgetter("group")):
        yield _Suffixes.of_blocks(_compact_blocks(blocks, depth), depth)


def _build_subtrees(
    depth: int, min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in _read_suffix_groups(batches, depth):
        yield from _find_frequent_nodes(*group, min_count)


def _compact_blocks(blocks: Iterable[dict], depth: int) -> list[dict]:
    """Merge a group's blocks incrementally, since every corpus segment may contribute the same phrase."""
    buffer = []
    for block in blocks:
        buffer.append(block)
        if len(buffer) >= BLOCKS_PER_MERGE:
            suffixes, counts, prefix_lengths = _Suffixes.of_blocks(buffer, depth)
            buffer = suffixes.as_blocks(
                suffixes.prefix_hashes()[-1],
                np.zeros_like(counts),
                counts,
                prefix_lengths,
            )
    return buffer


def _find_frequent_nodes(
    suffixes: _Suffixes, counts: np.ndarray, prefix_lengths: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Expand a group's subtrees level by level, sorting each node's leaves into its branches.

    Nodes with a count below ``min_count`` are pruned, unless other groups may hold part of that count.
    """
    end_id = _find_end_marker_id(suffixes.vocabulary)
    leaves = np.arange(len(counts))
    nodes = np.zeros(len(counts), np.int64)
    for n_words, labels in enumerate(suffixes.paths):
        is_active = (labels.take(leaves) != end_id) | (n_words == 0)
        if not is_active.any():
            return
        leaves = leaves[is_active]
        branch_keys = nodes[is_active] << 32 | labels.take(leaves)
        order = np.argsort(branch_keys)
        leaves = leaves.take(order)
        is_node_start = np.diff(branch_keys.take(order), prepend=-1) > 0
        nodes = np.cumsum(is_node_start) - 1
        totals = np.add.reduceat(counts.take(leaves), np.flatnonzero(is_node_start))
        keep_mask = (totals >= min_count) | (
            prefix_lengths.take(leaves[is_node_start]) > n_words
        )
        yield suffixes.as_nodes(
            leaves[is_node_start][keep_mask], n_words, totals[keep_mask]
        )
        leaves = leaves[keep_mask.take(nodes)]
        nodes = nodes[keep_mask.take(nodes)]
