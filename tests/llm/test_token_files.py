"""Round-trip tests for Elias-Fano encoding and token files, using whole-text tokenization as the reference."""

import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    read_records,
)
from vouchercast.llm import jobs
from vouchercast.llm.elias_fano import EliasFano, encode
from vouchercast.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from vouchercast.llm.tokenizing import TextEncoder

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\x1f\x85\xa0\u2003\u3000.,'aé1—😀",
    "'s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of(tokenizer_definition):
    tokenizer = Tokenizer.from_str(tokenizer_definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_definition):
    return TextEncoder(tokenizer_definition)


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = EliasFano(encode(np.array(values, np.uint64)))
    assert list(encoded) == encoded.select(0, len(values)).tolist() == values


def test_elias_fano_uses_near_minimal_space_and_supports_range_select():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 1000, 5000))
    data = encode(values)
    assert 8 * len(data) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    for start, stop in [
        (0, 1),
        (255, 257),
        (256, 512),
        (700, 3000),
        (4999, 5000),
        (9, 9),
    ]:
        assert (
            EliasFano(data).select(start, stop).tolist() == values[start:stop].tolist()
        )
    with pytest.raises(ValueError, match="never decrease"):
        encode(np.array([2, 1]))


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoder, ids_of, texts):
    for ids, offsets in encoder.encode([pa.array(texts).cast(pa.binary())] * 2):
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    ((ids, offsets),) = TextEncoder(definition).encode(
        [pa.array([b"", b"Some  Words, here"])]
    )
    expected = (
        Tokenizer.from_str(definition)
        .encode("Some  Words, here", add_special_tokens=False)
        .ids
    )
    assert (ids.tolist(), offsets.tolist()) == (expected, [0, 0, len(expected)])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tokenizer_definition, ids_of, tmp_path, end_id
):
    texts = make_edge_case_texts() + [(3 * n, prose(n, n)) for n in range(60)]
    path = tmp_path / "with space"
    manifest = write_token_files(
        make_documents_df(spark, texts), str(path), tokenizer_definition, end_id, 2000
    ).collect()
    # Simulate a partial file left behind by a failed task attempt.
    (path / "tokens-000000-0000-lost.bin").write_bytes(b"half a file")

    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*ids_of(text), end_id]) for doc_id, text in texts
    )
    assert [row.doc_id for row in rows] == sorted(
        n for n, _ in texts if n is not None
    ) + [None, None]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    entry = max(
        (entry for entry in manifest if entry.start <= rows[20].start),
        key=lambda entry: entry.start,
    )
    assert len(manifest) > 3
    with open_token_file(str(path / entry.file)) as token_file:
        assert token_file[token_file.index_of(57)].tolist() == [
            *ids_of(prose(19, 19)),
            end_id,
        ]
        with pytest.raises(KeyError):
            token_file.index_of(58)
    with pytest.raises(ValueError, match="not a complete"), open_token_file(
        str(path / "tokens-000000-0000-lost.bin")
    ):
        pass


def test_empty_input_writes_no_token_files_and_existing_output_is_not_overwritten(
    spark, tokenizer_definition, tmp_path
):
    path = str(tmp_path / "tokens")
    assert (
        write_token_files(
            make_documents_df(spark, []), path, tokenizer_definition, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, path).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), path, tokenizer_definition, 2)


def test_job_matches_tokenizer_output(spark, sample_corpus, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_records(sample_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.token_file_contents(spark, sample_corpus).collect()) == expected
