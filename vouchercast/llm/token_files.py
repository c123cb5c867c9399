"""Store a corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

File layout, in order (little-endian):

1. the concatenated token ids of its documents, as 16-bit integers if the vocabulary fits and 32-bit otherwise,
   so that a trainer can memory-map them from byte 0;
2. the Elias-Fano encoded start offsets of the documents, plus the end offset of the last one;
3. the Elias-Fano encoded ``doc_id`` values, relative to the first;
4. a footer with the sizes of these three sections, the first ``doc_id``, the bytes per token id and magic bytes.

A Parquet manifest lists the files in order. Spark commits the manifest, so it only references complete files from
successful task attempts; partial files left by a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from vouchercast.llm import elias_fano
from vouchercast.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    chunk_by_weight,
    lengths_to_offsets,
    slices,
)
from vouchercast.llm.frames import settle
from vouchercast.llm.ordering import with_preceding_weight
from vouchercast.llm.tokenizing import TextEncoder
from vouchercast.sources.storage import exists, join_path, make_folder, to_qualified_uri

# Approximate input text size per file. A task holds this much text in memory while encoding it.
TEXT_BYTES_PER_FILE = 2**25

_MAGIC = b"TOKEF01"
_FOOTER_FORMAT = "<QIIqB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MANIFEST_SCHEMA = "part int, number int, file string, n_documents bigint, n_tokens bigint, index_bytes bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class TokenFile:
    """Random-access reader for the documents in one token file. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        id_bytes, offset_bytes, doc_id_bytes, self._first_doc_id, self._id_width, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        self._file = file
        self.offsets = elias_fano.EliasFano(file.read_at(offset_bytes, id_bytes))
        self._doc_ids = elias_fano.EliasFano(
            file.read_at(doc_id_bytes, id_bytes + offset_bytes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``, including the end-of-document token."""
        return self.ids_between(self.offsets[index], self.offsets[index + 1])

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, ignoring document boundaries."""
        data = self._file.read_at(
            (stop - start) * self._id_width, start * self._id_width
        )
        return np.frombuffer(data, f"<u{self._id_width}")

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of every document in the file."""
        non_null_ids = self._doc_ids.select(0, len(self)).view(np.int64) + np.int64(
            self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )

    def index_of(self, doc_id: int) -> int:
        """Return the index of the first document with ``doc_id``, or raise ``KeyError`` if there is none."""
        index = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        if (
            index == len(self._doc_ids)
            or self._doc_ids[index] != doc_id - self._first_doc_id
        ):
            raise KeyError(doc_id)
        return index


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file by URI or absolute path. Does not require a Spark session."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        yield TokenFile(file)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Tokenize all texts in ascending ``doc_id`` order into the new directory ``path`` and return the manifest.

    ``tokenizer`` is a JSON tokenizer definition. ``end_id`` is appended to every document, so a null or empty text
    produces only that token. All rows are written, including duplicates; ties on ``doc_id`` are broken by text hash,
    and null ids sort last. Invalid UTF-8 bytes are encoded as the replacement character. Executors write the files
    through PyArrow, so ``path`` must be on a file system that PyArrow supports.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError(f"The end id must be an unsigned 32-bit number, not {end_id}")
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    make_folder(spark, path)
    text_col = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    texts_df = documents.select(col("doc_id").cast("bigint"), text_col.alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_fn = partial(
        _write_partition,
        to_qualified_uri(spark, path),
        spark.sparkContext.broadcast(tokenizer),
        end_id,
    )
    files_df = settle(
        sorted_df.mapInArrow(partial(write_fn, text_bytes_per_file), _MANIFEST_SCHEMA)
    )
    manifest_df = with_preceding_weight(
        files_df, ["part", "number"], "n_tokens"
    ).withColumnRenamed("before", "start")
    return settle(manifest_df.drop("part", "number"), join_path(path, "manifest"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers, regardless of the width stored in the files.
    """
    manifest_df = spark.read.parquet(join_path(path, "manifest"))
    # Manifest rows are tiny but expensive to process, so Spark must not derive the task count from their size.
    repartitioned_df = manifest_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    )
    return repartitioned_df.mapInArrow(
        partial(_read_files, to_qualified_uri(spark, path)), _DOCUMENTS_SCHEMA
    )


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    file_batches = []
    for batch in slices(batches, "text", min(target_bytes, SLICE_BYTES)):
        file_batches.append(batch)
        if sum(buffered.nbytes for buffered in file_batches) >= target_bytes:
            yield file_batches
            file_batches = []
    if file_batches:
        yield file_batches


def _write_partition(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    text_bytes_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    id_width = 2 if max(encoder.id_count - 1, end_id) < 2**16 else 4
    for file_number, file_batches in enumerate(
        _group_batches_by_file(batches, text_bytes_per_file)
    ):
        # The random suffix prevents two attempts of a task from writing to the same file.
        file_name = (
            f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex[:12]}.bin"
        )
        file_system, path = FileSystem.from_uri(join_path(folder, file_name))
        doc_lengths = []
        with file_system.open_output_stream(path) as file:
            for token_ids, offsets in encoder.encode(
                [batch["text"] for batch in file_batches]
            ):
                file.write(
                    np.insert(token_ids, offsets[1:], end_id)
                    .astype(f"<u{id_width}")
                    .tobytes()
                )
                doc_lengths.append(np.diff(offsets) + 1)
            offsets = lengths_to_offsets(np.concatenate(doc_lengths))
            doc_ids = np.concatenate(
                [batch["doc_id"].drop_null().to_numpy() for batch in file_batches]
            )
            index_bytes = file.write(_serialize_index(offsets, doc_ids, id_width))
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "number": pa.array([file_number], pa.int32()),
                "file": [file_name],
                "n_documents": [len(offsets) - 1],
                "n_tokens": offsets[-1:],
                "index_bytes": [index_bytes],
            }
        )


def _serialize_index(offsets: np.ndarray, doc_ids: np.ndarray, id_width: int) -> bytes:
    """Serialize the sections that follow the token ids: document offsets, document ids and the footer."""
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    encoded_offsets = elias_fano.encode(offsets)
    encoded_doc_ids = elias_fano.encode((doc_ids - first_doc_id).view(np.uint64))
    section_sizes = (
        int(offsets[-1]) * id_width,
        len(encoded_offsets),
        len(encoded_doc_ids),
    )
    return (
        encoded_offsets
        + encoded_doc_ids
        + struct.pack(_FOOTER_FORMAT, *section_sizes, first_doc_id, id_width, _MAGIC)
    )


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_token_file(join_path(folder, entry["file"])) as file:
            doc_ids, offsets = file.doc_ids(), file.offsets.select(
                0, len(file) + 1
            ).astype(np.int64)
            for chunk in chunk_by_weight(np.diff(offsets), SLICE_BYTES):
                bounds = offsets[chunk.start : chunk.stop + 1]
                token_ids = file.ids_between(int(bounds[0]), int(bounds[-1])).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            token_ids, (bounds - bounds[0]) * token_ids.itemsize
                        ).cast(pa.binary()),
                    }
                )
