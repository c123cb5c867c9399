"""End-to-end pipeline tests on a synthetic corpus with known cases. The toxic word is made up for the tests."""

from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_texts, prose
from vouchercast.llm.frames import settle
from vouchercast.sources.reports import report_table


def write_corpus(spark, corpus_dir: Path, texts, labels, benchmark_items) -> str:
    tables = {
        "documents": make_documents_df(spark, texts),
        "labels": report_table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": report_table(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_applies_and_preserves_clean_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    toxic_ids = set(range(0, 200, 4))
    texts = [
        (n, prose(n, 80) + " gnarf" * (n in toxic_ids), "en", f"source{n % 3}")
        for n in range(200)
    ]
    texts += [
        (300, prose(1, 80), "en", "source0"),
        (301, f"{prose(301, 40)} {prose(777, 10)}", "de", None),
    ]
    labels = [(n, int(n in toxic_ids)) for n in range(150)]
    corpus_dir = write_corpus(
        spark, tmp_path, texts + make_edge_case_texts(), labels, [(1, prose(777, 30))]
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    stage_ids = [stage_dfs[0].select("doc_id").collect()]
    on_disk_counts = []

    def settle_spy(*args):
        stage_dfs.append(settle(*args))
        stage_ids.append(stage_dfs[-1].select("doc_id").collect())
        on_disk_counts.append(
            sum(
                Path(urlparse(df.inputFiles()[0]).path).exists() for df in stage_dfs[1:]
            )
        )
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", settle_spy)
    result = corpus_pipeline.run(spark, corpus_dir)

    assert {tuple(df.columns) for df in stage_dfs[:-1]} == {tuple(stage_dfs[0].columns)}
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = stage_ids
    assert {row.doc_id for row in set(raw) - set(non_toxic)} == toxic_ids
    assert {row.doc_id for row in set(non_toxic) - set(deduplicated)} == {
        300,
        902,
        903,
        2**63 - 1,
    }
    assert set(deduplicated) - set(decontaminated) == {(301,)}
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert sort_rows(sharded) == sort_rows(mixed)
    assert result.select("shard", "slot").distinct().count() == len(mixed)
    assert on_disk_counts == [1, 2, 2, 2, 2]


def test_sharding_interleaves_copies_and_sources_in_read_order(spark):
    copies = [(n, prose(n, 3)[:9], "en", f"source{n % 4}") for n in range(400)] * 3
    rows = corpus_pipeline.shard(
        spark, settle(make_documents_df(spark, copies)), ""
    ).collect()
    by_slot, by_read_order = (
        sorted(rows, key=itemgetter(*sort_keys))
        for sort_keys in (["shard", "slot"], ["read_order"])
    )
    for sorted_rows in (by_slot, by_read_order):
        assert sum(
            prev.doc_id == curr.doc_id for prev, curr in pairwise(sorted_rows)
        ) < 0.02 * len(rows)
    assert sum(
        prev.source == curr.source for prev, curr in pairwise(by_read_order)
    ) < 0.3 * len(rows)


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
