"""Tests for source mixing with Poisson resampling: copy counts, source shares and shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    spark_hash,
)
from vouchercast.llm import jobs
from vouchercast.llm.mixing import mix_sources, build_mixture_plan, poisson_quantile
from vouchercast.sources.reports import report_table


def reference_poisson_quantile(rate, uniform):
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return (
        next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > uniform) if rate else 0
    )


def test_poisson_quantile_matches_reference_at_extreme_rates(spark):
    cases = [
        (rate, u)
        for rate in (0.0, 1e-9, 0.3, 1.0, 7.5, 120.0, 5000.0)
        for u in (1e-6, 0.2, 0.5, 0.75, 0.999999)
    ]
    cases_df = report_table(spark, cases, "rate double, uniform double")
    actual = cases_df.select(
        "*", poisson_quantile(col("rate"), col("uniform"))
    ).collect()
    assert actual == [(*case, reference_poisson_quantile(*case)) for case in cases]


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(
    spark, eager_salting
):
    sources = ["web"] * 4000 + ["books"] * 500 + [None] * 500 + ["unnamed"] * 100
    texts = [
        (n, "x" * (30 if source == "books" else 10), "en", source)
        for n, source in enumerate(sources)
    ]
    documents = make_documents_df(spark, texts)
    plan = build_mixture_plan(
        documents, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2
    )
    assert dict(plan.select("source", "repeat_rate").collect()) == approx(
        {"web": 30.5 / 40, "books": 61 / 15, None: 30.5 / 5, "unnamed": 0}
    )
    mixed = mix_sources(documents, plan).toPandas()
    shares = mixed.groupby(mixed.source.fillna("null")).n_chars.sum() / 122_000
    assert dict(shares) == approx({"web": 0.25, "books": 0.5, "null": 0.25}, abs=0.03)
    assert (
        mixed.groupby("doc_id")["copy"].nunique()
        == mixed.groupby("doc_id").n_copies.max()
    ).all()
    assert mixed[mixed.source == "web"].doc_id.nunique() / 4000 == approx(
        1 - math.exp(-30.5 / 40), abs=0.03
    )
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (mixed.source[:1000] == "books").mean() == approx(
        (mixed.source == "books").mean(), abs=0.05
    )
    assert (
        mix_sources(make_documents_df(spark, texts[::-1], partitions=5), plan)
        .toPandas()
        .equals(mixed)
    )
    assert (
        not mix_sources(documents, plan, seed=1).toPandas().doc_id.equals(mixed.doc_id)
    )


def test_replicates_edge_case_rows_and_overwrites_conflicting_columns(spark):
    documents = make_documents_df(
        spark, [*make_edge_case_texts(), (1, None, "en", "textless")]
    )
    mixed = mix_sources(documents, build_mixture_plan(documents, epochs=20))
    added_columns = ["copy", "n_copies", "target_share", "repeat_rate", "shuffle_key"]
    assert (
        mixed.columns
        == [name for name in documents.columns if name != "Copy"] + added_columns
    )
    copy_counts = Counter(
        map(tuple, mixed.select("doc_id", "text", "n_copies").collect())
    )
    assert {row[:2]: n // row[2] for row, n in copy_counts.items()} == Counter(
        make_edge_case_texts()
    )


def test_copies_and_shuffle_order_match_reference(spark):
    rows = [(*row, "en", None) for row in make_edge_case_texts()] + [
        (n, prose(n, 99), "en", f"s{n % 3}") for n in range(30)
    ]
    rows.append((0, prose(0, 99), "de", "s0"))
    source_bytes, expected = Counter(), []
    for _, text, _, source in rows:
        source_bytes[source] += len((text or "").encode())
    for doc_id, text, lang, source in rows:
        rate = (
            source_bytes.total()
            / sum(map(math.sqrt, source_bytes.values()))
            / math.sqrt(source_bytes[source])
        )
        row_hash = spark_hash(
            (7).to_bytes(4, "little"), doc_id, spark_hash((text or "").encode())
        )
        for copy in range(reference_poisson_quantile(rate, (row_hash >> 11) / 2**53)):
            shuffle_key = (
                spark_hash(row_hash, copy.to_bytes(4, "little")) + 2**63
            ) % 2**64 - 2**63
            expected.append((shuffle_key, doc_id, lang, copy))
    documents = make_documents_df(spark, rows)
    mixed = mix_sources(documents, build_mixture_plan(documents), seed=7).select(
        "shuffle_key", "doc_id", "lang", "copy"
    )
    actual = mixed.collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert [row.shuffle_key for row in actual] == sorted(row[0] for row in expected)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    documents = make_documents_df(spark, [])
    assert mix_sources(documents, build_mixture_plan(documents)).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        build_mixture_plan(documents, {"web": -1})


def test_job_outputs_about_one_epoch(spark, sample_corpus):
    documents = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    assert jobs.source_mixture(spark, sample_corpus).count() == approx(
        documents.count(), rel=0.15
    )
