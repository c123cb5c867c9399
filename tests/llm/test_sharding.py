"""Tests for Hilbert curve ordering, shard balance and partition pruning on read."""

import random
import re
import zlib
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.comparing import get_physical_plan, session_settings
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    read_records,
    spark_hash,
)
from vouchercast.llm import jobs
from vouchercast.llm.ordering import with_position
from vouchercast.llm.sharding import (
    hilbert_index,
    read_shards,
    shard_documents,
    write_shards,
)
from vouchercast.sources.reports import report_table


@pytest.fixture
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def assert_shards_follow_curve(pdf):
    sorted_pdf = pdf.sort_values(["shard", "slot"])
    assert sorted_pdf.curve_index.is_monotonic_increasing
    assert list(sorted_pdf.slot) == list(sorted_pdf.groupby("shard").cumcount())


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = report_table(
        spark, zip(product(range(2**bits), repeat=dimensions)), "cell array<bigint>"
    )
    curve = (
        cells.withColumn("curve_index", hilbert_index(cells.cell, dimensions, bits))
        .sort("curve_index")
        .collect()
    )
    assert [row.curve_index for row in curve] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell))
        for prev, curr in zip(curve, curve[1:])
    } == {1}


def test_row_counts_are_balanced_with_skewed_cell_and_edge_case_rows(
    spark, many_ranges
):
    texts = make_edge_case_texts() + [(n, "same", "en", "hot") for n in range(200)]
    documents = make_documents_df(spark, texts)
    sharded = shard_documents(documents, 7)
    assert sharded.columns == [
        name for name in documents.columns if name != "shard"
    ] + ["curve_index", "shard", "slot"]
    assert not re.findall("Python|Pandas|Arrow|RDD", get_physical_plan(sharded))
    assert sort_rows(sharded.select("doc_id", "text").collect()) == sort_rows(
        row[:2] for row in texts
    )
    pdf = sharded.toPandas()
    assert sorted(pdf.shard.value_counts()) == [30, 30, 31, 31, 31, 31, 31]
    assert_shards_follow_curve(pdf)


def reference_hilbert_curve(bits):
    """Return the cells of the 2D Hilbert curve in order, built from four sub-curves with the first and last reflected."""
    if not bits:
        return [(0, 0)]
    sub_curve = reference_hilbert_curve(bits - 1)
    half = 2 ** (bits - 1)
    upper_half = [(x + shift, y + half) for shift in (0, half) for x, y in sub_curve]
    return (
        [(y, x) for x, y in sub_curve]
        + upper_half
        + [(2 * half - 1 - y, half - 1 - x) for x, y in sub_curve]
    )


def test_curve_index_shard_and_slot_match_reference(spark, many_ranges):
    rng = random.Random(2)
    rows = [
        (n, "x" * rng.randrange(30), None, rng.choice([None, *"aaaaabcdefgh"]))
        for n in range(150)
    ]
    rows += [(*row, None, "odd") for row in make_edge_case_texts()]

    def bucketize(values):
        non_null = [value for value in values if value is not None]
        midranks = (
            (
                0
                if value is None
                else sum(v < value for v in non_null) + non_null.count(value) / 2
            )
            for value in values
        )
        return [int(midrank / len(non_null) * 8) for midrank in midranks]

    cells = zip(
        bucketize([row[3] for row in rows]),
        bucketize([None if row[1] is None else len(row[1]) for row in rows]),
    )
    row_hashes = (
        spark_hash(doc_id, spark_hash((text or "").encode()))
        for doc_id, text, *_ in rows
    )
    ordered = sorted(
        zip(
            map(reference_hilbert_curve(3).index, cells),
            row_hashes,
            (row[0] for row in rows),
        )
    )
    expected = [
        (doc_id, index, shard, slot)
        for shard in range(7)
        for slot, (index, _, doc_id) in enumerate(
            ordered[shard * len(rows) // 7 : (shard + 1) * len(rows) // 7]
        )
    ]
    sharded = shard_documents(
        make_documents_df(spark, rows), 7, ("source", "n_chars"), bits=3
    )
    assert sort_rows(
        sharded.select("doc_id", "curve_index", "shard", "slot").collect()
    ) == sort_rows(expected)


def test_byte_balanced_shards_support_partition_pruning_on_any_dimension(
    spark, many_ranges, tmp_path
):
    rng = random.Random(1)
    texts = [
        (n, "x" * rng.randrange(200), None, f"source{rng.randrange(10, 50)}")
        for n in range(2000)
    ]
    dimensions = ("source", "n_chars")
    sharded = shard_documents(
        make_documents_df(spark, texts), 16, dimensions, balance="bytes"
    )
    pdf = write_shards(sharded, str(tmp_path), dimensions).toPandas()
    shard_sizes = (pdf.n_chars + 8).groupby(pdf.shard).sum()
    assert (
        len(shard_sizes) == 16 and (shard_sizes - shard_sizes.mean()).abs().max() <= 207
    )
    assert_shards_follow_curve(pdf)
    for name, bounds in {
        "source": ("source12", "source14"),
        "n_chars": (20, 30),
    }.items():
        filtered_df = read_shards(spark, str(tmp_path), {name: bounds})
        assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
            pdf.doc_id[pdf[name].between(*bounds)]
        )
        (scanned_shards,) = re.findall(
            r"PartitionFilters: .*IN \(([\d,]+)\)", get_physical_plan(filtered_df)
        )
        assert len(scanned_shards.split(",")) <= 8


def test_partitions_are_byte_balanced_when_large_rows_sort_together(spark):
    df = spark.range(4000).selectExpr("id", "IF(id < 3600, 1, 100) AS size")
    numbered_df = with_position(df, "id", "size")
    assert numbered_df.where("position <> id").count() == 0
    partition_sizes = [
        pq.read_table(path)["size"].to_numpy().sum()
        for path in numbered_df.inputFiles()
    ]
    assert max(partition_sizes) - min(partition_sizes) <= 200


def test_handles_empty_input_and_fewer_rows_than_shards(spark, tmp_path):
    empty_df = shard_documents(make_documents_df(spark, []), 4, ["lang"])
    assert write_shards(empty_df, str(tmp_path), ["lang"]).count() == 0
    small_df = shard_documents(
        make_documents_df(spark, [(1, None), (2, None)]), 4, ["lang"]
    )
    assert sorted(small_df.select("doc_id", "shard", "slot").collect()) == [
        (1, 1, 0),
        (2, 3, 0),
    ]
    with pytest.raises(ValueError, match="Cannot cut"):
        shard_documents(small_df, 0)


def test_job_round_trips_all_documents_through_24_balanced_shards(spark, sample_corpus):
    pdf = jobs.shard_contents(spark, sample_corpus).toPandas()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_records(sample_corpus, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(zip(pdf.doc_id, pdf["size"], pdf.text_crc32)) == sorted(expected)
    counts = pdf.shard.value_counts()
    assert (sorted(counts.index), set(pdf.law)) == (list(range(24)), {"rows"})
    assert counts.max() - counts.min() <= 1
    assert_shards_follow_curve(pdf)
