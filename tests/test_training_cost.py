"""Tests for training cost at scale: driver memory, shuffle size and histogram computation."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from tests.comparing import get_physical_plan, rank_sum_auc
from tests.learning import INPUTS, get_tree_nodes, make_synthetic_dataset
from vouchercast.model import bundles, shard_sums
from vouchercast.model.boosting import (
    RedemptionModel,
    fit,
    fit_subsets,
    predict_probabilities,
)
from vouchercast.model.bundles import BundledBins, bundle_features
from vouchercast.model.examples import BinnedDataset
from vouchercast.model.growth import SplitSearch
from vouchercast.model.rounds import BoostingRound
from vouchercast.model.settings import LEAF_WISE, MAIN, SHALLOW
from vouchercast.model.shard_sums import contest, count_margins_by_range
from vouchercast.model.shards import binned_once
from vouchercast.model.trees import Tree


@pytest.mark.parametrize("settings", [MAIN.limited_to(3), LEAF_WISE.limited_to(1)])
def test_driver_collects_splits_but_not_histograms(spark, monkeypatch, settings):
    feature_names = [f"input_{n}" for n in range(30)]
    feature_exprs = (
        f"pmod(hash(id, '{name}'), 250) AS {name}" for name in feature_names
    )
    dataset = BinnedDataset.of(
        spark.range(3000).selectExpr(*feature_exprs, "int(id % 3 = 0) AS label"),
        feature_names,
    )
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    assert all(len(tree.nodes) > 15 for tree in fit(dataset, settings).trees)
    histogram_bytes = 16 * dataset.bins.counts.sum()
    assert 0 < len(pickle.dumps(collected)) < histogram_bytes


def test_correlated_features_share_one_bundle_and_produce_same_histograms():
    rng = np.random.default_rng(1)
    merchant_ids, independent_feature = rng.integers(200, size=(2, 30_000))
    bins = np.vstack(
        [rng.integers(256, size=(20, 200))[:, merchant_ids], independent_feature]
    ).astype(np.uint8)
    arrays = bundle_features(bins, np.full(21, 256))
    assert arrays["codes"].shape == (30_000, 2)

    bundled_bins = BundledBins(arrays)
    weights = rng.integers(-9, 9, 30_000)
    row_mask = rng.random(30_000) < 0.4
    assert np.array_equal(
        [bundled_bins[feature_index] for feature_index in range(21)], bins
    )
    expected = np.concatenate(
        [np.bincount(column, weights * row_mask, 256) for column in bins]
    )
    sums = bundled_bins.sums_by_code(
        bundled_bins.codes_of(np.arange(21)), weights, row_mask
    )
    assert np.array_equal(bundled_bins.folded(sums, 21 * 256), expected)


def test_distinct_margins_compress_to_under_six_shuffle_bytes_each():
    margins = np.random.default_rng(1).normal(-3, 1, 200_000)
    assert len(
        pa.compress(pickle.dumps(list(count_margins_by_range(0, margins, [-3]))), "lz4")
    ) < 6 * len(margins)


def test_packed_margins_give_exact_auc_with_mixed_signs_and_ties():
    rng = np.random.default_rng(1)
    margins = rng.choice(
        [-2.5, -5e-324, -0.0, 0.0, 1.0, np.nextafter(1, 2), *rng.normal(size=5)], 9000
    )
    labels = rng.integers(2, size=9000)
    shard_ids = np.arange(9000) % 3
    shard_counts = (
        count_margins_by_range(label, margins[(labels == label) & (shard_ids == n)], ())
        for label in (0, 1)
        for n in range(3)
    )
    negatives, positives, doubled_u_statistic = contest(
        counts for range_counts in shard_counts for _, counts in range_counts
    )
    assert (negatives, positives) == tuple(np.bincount(labels))
    assert doubled_u_statistic / (2 * negatives * positives) == pytest.approx(
        rank_sum_auc(margins, labels), abs=1e-12
    )


def test_last_level_builds_histograms_only_for_candidate_features_and_finds_same_split(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    bin_counts = np.full(10, 50)
    quantization_step = 2.0**-32
    shard = bundle_features(
        rng.integers(50, size=(10, 2000), dtype=np.uint8), bin_counts
    )
    shard |= {
        "labels": rng.integers(2, size=2000),
        "places": rng.integers(2**64, size=2000, dtype=np.uint64),
    }
    shards_with_state = [(shard, shard_sums.first_state({0: (0.0, [])}, shard))]
    recorded_sums = []
    original_sums_by_code = BundledBins.sums_by_code
    monkeypatch.setattr(
        BundledBins,
        "sums_by_code",
        lambda *args: recorded_sums.append(original_sums_by_code(*args))
        or recorded_sums[-1],
    )

    def find_best_splits(request):
        requests = {0: (0, 7, request)}
        histograms = shard_sums.histograms(
            {},
            requests,
            1.0 - 2.0**-32,
            bin_counts,
            quantization_step,
            shards_with_state,
        )
        return dict(
            shard_sums.answers(requests, bin_counts, quantization_step, histograms)
        )[0]

    request = next(SplitSearch(np.arange(10), replace(MAIN, max_depth=1), 7).grow())
    best_splits = find_best_splits(request)
    assert np.count_nonzero(recorded_sums) == 5 * 50
    assert all(
        map(
            np.array_equal,
            best_splits,
            find_best_splits(request._replace(is_last=False)),
        )
    )


def test_reading_one_feature_does_not_decode_whole_bundle():
    rng = np.random.default_rng(1)
    bins = rng.integers(256, size=(40, 200), dtype=np.uint8)[
        :, rng.integers(200, size=30_000)
    ]
    bundled_bins = BundledBins(bundle_features(bins, np.full(40, 256)))
    tracemalloc.start()
    decoded, (allocated_bytes, _) = bundled_bins[17], tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(decoded, bins[17])
    assert allocated_bytes < 10 * decoded.nbytes


@pytest.mark.parametrize("left", [2, 126, 254])
def test_row_routing_encodes_leaf_and_subsample_flag_for_any_tree_size(left):
    rng = np.random.default_rng(1)
    tree = Tree.stump(left + 1)
    tree.split(1, inputs=0, thresholds=20, lefts=left)
    bins = rng.integers(50, size=(1, 900), dtype=np.uint8)
    sampling_keys = rng.integers(2**64, size=900, dtype=np.uint64)
    shard = {
        **bundle_features(bins, np.array([50])),
        "labels": np.zeros(900),
        "places": sampling_keys,
    }
    shard_with_state = shard, shard_sums.first_state({0: (0.0, [])}, shard)
    (slots,) = shard_sums.next_state(
        {}, {0: [tree.splits]}, [1], 0.5, shard_with_state
    )["slots"][0]
    assert np.array_equal(slots // 2, np.where(bins[0] < 20, left, left + 1))
    assert np.array_equal(slots % 2, sampling_keys < 2**63)


def test_step_fitting_aggregates_only_leaf_sums_and_counts_rows_once(
    spark, monkeypatch
):
    reduce_results = []
    original_tree_reduce = RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: reduce_results.append(original_tree_reduce(*args))
        or reduce_results[-1],
    )
    model = fit(
        BinnedDataset.of(make_synthetic_dataset(spark, 1), INPUTS),
        replace(MAIN, max_depth=2, round_limit=3),
    )
    leaf_counts = [len(tree.nodes) - len(tree.inner_nodes) for tree in model.trees]
    assert [sums.shape for (sums,) in reduce_results] == [
        (sum(leaf_counts), 3),
        (sum(leaf_counts[1:]), 2),
    ]


def test_bundling_separates_independent_features_without_comparing_all_rows(
    monkeypatch,
):
    bins = np.random.default_rng(1).integers(200, size=(20, 30_000), dtype=np.uint8)
    compared_row_counts = []
    original_meet = bundles._Bundle.meet
    monkeypatch.setattr(
        bundles._Bundle,
        "meet",
        lambda bundle, column: compared_row_counts.append(len(column))
        or original_meet(bundle, column),
    )
    assert bundle_features(bins, np.full(20, 200))["homes"].tolist() == list(range(20))
    assert sum(compared_row_counts) < 2 * bins.size


def test_counting_examples_does_not_evaluate_feature_columns(spark):
    reference_dataset = BinnedDataset.of(make_synthetic_dataset(spark, 1), INPUTS)
    failing_exprs = (f"double(raise_error(string(id))) AS {name}" for name in INPUTS)
    dataset = BinnedDataset.of(
        spark.range(90).selectExpr(*failing_exprs, "int(id % 3 = 0) AS label"),
        INPUTS,
        reference_dataset.bins,
    )
    assert (dataset.row_count, dataset.positives) == (90, 30)


def test_scoring_feature_subset_models_in_one_udf_call_matches_individual_scores(spark):
    df = make_synthetic_dataset(spark, 1)
    models = fit_subsets(
        BinnedDataset.of(df, INPUTS),
        SHALLOW.limited_to(1),
        [("weak", "noise"), (), ("strong", "weak")],
    )
    scored_df = df.withColumn("together", predict_probabilities(models, df))
    assert get_physical_plan(scored_df).count("predict(") == 1
    for column, model in zip("abc", models):
        scored_df = model.score(scored_df, column)
    assert all(row.together == [row.a, row.b, row.c] for row in scored_df.collect())


@pytest.fixture
def binnings(spark, monkeypatch):
    """Record each call to ``BinnedDataset.shards`` and assert on teardown that no cached RDDs leaked."""
    calls = []
    original_shards = BinnedDataset.shards
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    monkeypatch.setattr(
        BinnedDataset,
        "shards",
        lambda *args: calls.append(args) or original_shards(*args),
    )
    cached_before = set(get_cached_rdds())
    yield calls
    assert set(get_cached_rdds()) <= cached_before


def test_leaf_wise_trees_are_unchanged_when_reusing_level_wise_bin_matrix(
    spark, binnings
):
    dataset = BinnedDataset.of(make_synthetic_dataset(spark, 1), INPUTS)
    settings = replace(LEAF_WISE, max_leaves=5, round_limit=1)
    with binned_once(dataset) as cached_dataset:
        nodes = get_tree_nodes(spark, fit(cached_dataset, settings))
    assert len(binnings) == 1
    assert nodes.equals(get_tree_nodes(spark, fit(dataset, settings)))


@pytest.fixture
def long_model():
    """Return a model with 500 full trees of depth 5."""
    tree = Tree.stump(63)
    inner_nodes = np.arange(1, 32)
    tree.split(
        inner_nodes, inputs=0, thresholds=inner_nodes / 32, lefts=2 * inner_nodes
    )
    return RedemptionModel(("strong",), 0.0, (BoostingRound(tree, 0.5),) * 500)


def test_node_table_materializes_one_driver_row_per_round_not_per_node(
    spark, long_model
):
    nodes_df = long_model.node_table(spark)
    assert (
        nodes_df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .data()
        .size()
        == 500
    )
    assert nodes_df.select("round_no", "node_id").distinct().count() == 500 * 63
