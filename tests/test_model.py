"""Tests for gradient-boosted tree training on synthetic data with a known signal."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.comparing import rank_sum_auc, session_settings
from tests.learning import (
    INPUTS,
    get_tree_nodes,
    make_synthetic_dataset,
    replay_boosting_rounds,
)
from vouchercast.model import examples, shards
from vouchercast.model.boosting import (
    RedemptionModel,
    find_best_rounds,
    fit,
    fit_subsets,
    train,
)
from vouchercast.model.examples import BinnedDataset
from vouchercast.model.growth import SplitSearch
from vouchercast.model.settings import LEAF_WISE, MAIN, SHALLOW
from vouchercast.model.shards import Shards
from vouchercast.model.trees import Tree

FAST_SETTINGS = replace(SHALLOW, level_share=1, block_rounds=1, round_limit=4)
NO_SUBSAMPLING_SETTINGS = replace(
    MAIN, max_depth=3, row_share=1, input_share=1, level_share=1
)


@pytest.fixture(scope="module")
def training(spark):
    return make_synthetic_dataset(spark, 1)


@pytest.fixture(scope="module")
def holdout(spark):
    return make_synthetic_dataset(spark, 2)


@pytest.fixture(scope="module")
def data(training):
    return BinnedDataset.of(training, INPUTS)


@pytest.fixture(scope="module")
def model(data):
    return fit(data, FAST_SETTINGS)


def probabilities(model, df):
    return dict(model.score(df).select("id", "prob").collect())


def test_inputs_are_matched_by_name(model, holdout):
    assert probabilities(
        model, holdout.select("id", *reversed(INPUTS))
    ) == probabilities(model, holdout)
    with pytest.raises(ValueError, match="lack the model inputs .'weak'."):
        model.score(holdout.drop("weak"))


def test_training_is_independent_of_partitioning_and_row_order(
    model, training, holdout
):
    retrained_model = train(
        training.repartition(5).sortWithinPartitions("noise"), INPUTS, FAST_SETTINGS
    )
    assert probabilities(retrained_model, holdout) == probabilities(model, holdout)


def test_trees_are_unchanged_by_repartitioning_and_repeated_cache_eviction(
    spark, data, monkeypatch
):
    settings = replace(MAIN, max_depth=2, block_rounds=2, round_limit=7)
    expected = get_tree_nodes(spark, fit(data, settings))
    sc = spark.sparkContext
    original_aucs = Shards.aucs
    cached_before = set(sc._jsc.getPersistentRDDs())
    checkpoints_before = set(Path(urlparse(sc.getCheckpointDir()).path).glob("rdd-*"))

    def evict_caches_and_compute_aucs(*args):
        for rdd_id in sc._jsc.getPersistentRDDs():
            sc._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_aucs(*args)

    monkeypatch.setattr(examples, "ROWS_PER_SHARD", 1)
    monkeypatch.setattr(shards, "ROWS_PER_RANGE", 400)
    monkeypatch.setattr(shards, "MAX_GATHERED_RANGES", 1)
    monkeypatch.setattr(shards, "MAX_GATHERED_BYTES", 1)
    monkeypatch.setattr(shards, "UPDATES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(Shards, "aucs", evict_caches_and_compute_aucs)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert get_tree_nodes(spark, fit(replace(data, tasks=7), settings)).equals(
            expected
        )
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
    assert (
        set(Path(urlparse(sc.getCheckpointDir()).path).glob("rdd-*"))
        <= checkpoints_before
    )


def test_rows_are_binned_once_and_spark_jobs_per_round_are_bounded(
    spark, data, monkeypatch
):
    sc = spark.sparkContext
    original_shards = BinnedDataset.shards
    binned_row_count = sc.accumulator(0)

    def shards_with_row_count(*args):
        return original_shards(*args).map(
            lambda shard: binned_row_count.add(len(shard["labels"])) or shard
        )

    def count_spark_jobs(settings):
        sc.setJobGroup(repr(settings), "training")
        fit(data, settings)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(repr(settings)))

    monkeypatch.setattr(BinnedDataset, "shards", shards_with_row_count)
    one_round_jobs, three_round_jobs = (
        count_spark_jobs(replace(MAIN, block_rounds=1, round_limit=limit))
        for limit in (1, 3)
    )
    assert 0 < three_round_jobs - one_round_jobs <= 2 * (MAIN.max_depth + 2)
    assert count_spark_jobs(MAIN.limited_to(40)) < 40
    assert binned_row_count.value == 3 * data.row_count


def compute_split_gains(pdf, gradient_stats, row_mask, thresholds):
    left_masks = np.array(
        [pdf[name] < edge for name, edges in zip(INPUTS, thresholds) for edge in edges]
    )
    left = (gradient_stats * row_mask) @ left_masks.T
    total = gradient_stats @ row_mask
    right = total[:, None] - left
    gains = (
        left[0] ** 2 / (left[1] + 1)
        + right[0] ** 2 / (right[1] + 1)
        - total[0] ** 2 / (total[1] + 1)
    )
    return np.where(np.minimum(left[1], right[1]) >= 1, gains, 0)


def get_node_gain(tree, node_id):
    node_scores = tree.residual**2 / (tree.weight + 1)
    return (
        node_scores[tree.parent_id == node_id].sum()
        - node_scores[tree.node_id == node_id].sum()
    )


@pytest.mark.parametrize("block_rounds", [1, 4])
def test_nodes_have_correct_gradient_sums_and_best_split(
    spark, training, data, block_rounds
):
    settings = replace(
        NO_SUBSAMPLING_SETTINGS,
        learning_rate=0.5,
        block_rounds=block_rounds,
        round_limit=2 * block_rounds + 1,
    )
    nodes = get_tree_nodes(spark, fit(data, settings))
    pdf = training.toPandas()
    assert list(nodes.base_margin.unique()) == [
        approx(np.log(pdf.label.mean() / (1 - pdf.label.mean())))
    ]
    for tree, gradient_stats, node_masks in list(
        replay_boosting_rounds(nodes, pdf, settings)
    )[::block_rounds]:
        for node_id in tree.node_id[tree.node_id < 8]:
            best_gain = compute_split_gains(
                pdf,
                gradient_stats,
                node_masks[node_id],
                data.bins.thresholds(halfway=True),
            ).max()
            assert max(get_node_gain(tree, node_id), 0) == approx(best_gain, abs=1e-6)


def test_block_fitting_matches_sequential_boosting(spark, training, data):
    settings = NO_SUBSAMPLING_SETTINGS.limited_to(45)
    assert (
        len(
            list(
                replay_boosting_rounds(
                    get_tree_nodes(spark, fit(data, settings)),
                    training.toPandas(),
                    settings,
                )
            )
        )
        == 45
    )


def test_split_below_min_child_weight_is_pruned():
    tree = Tree.stump(7)
    tree.split([1, 2, 3], inputs=0, thresholds=[4, 2, 6], lefts=[2, 4, 6])
    leaf_sums = np.array(
        [[0, 0, 0]] * 4 + [[5, 20, 10], [5, -10, 10], [1, 4, 9], [9, 56, 21]]
    )
    fitted_tree = tree.fitted_to(leaf_sums, 0.1, replace(MAIN, learning_rate=1))
    assert list(fitted_tree.nodes) == [1, 2, 3, 4, 5] and list(
        fitted_tree.rows[1:4]
    ) == [20, 10, 10]
    assert list(fitted_tree.steps[3:]) == approx([1.5, 1, -0.5, 1.5, 1.5])


@pytest.mark.parametrize("row_count", [1500, 40])
def test_leaf_wise_splits_match_exhaustive_search(spark, training, row_count):
    df = training.where(col("id") < row_count)
    data = BinnedDataset.of(df, INPUTS)
    pdf = df.toPandas()
    lower_bounds = [[b.min_value for b in bins] for bins in data.bins.by_input.values()]
    for tree, gradient_stats, node_masks in replay_boosting_rounds(
        get_tree_nodes(spark, fit(data, LEAF_WISE.limited_to(2))), pdf, LEAF_WISE
    ):
        best_gains = {
            node_id: compute_split_gains(pdf, gradient_stats, mask, lower_bounds).max()
            for node_id, mask in node_masks.items()
        }
        leaves = {1}
        for split_no, parent in enumerate(tree.parent_id[1::2], 1):
            assert get_node_gain(tree, parent) == approx(
                max(best_gains[leaf] for leaf in leaves), abs=1e-6
            )
            leaves ^= {parent, 2 * split_no, 2 * split_no + 1}
        assert (
            len(leaves) == 31
            if row_count == 1500
            else max(best_gains[leaf] for leaf in leaves) <= 1e-6
        )
        for node in tree.dropna(subset="threshold").itertuples():
            assert node.threshold in lower_bounds[INPUTS.index(node.feature_name)]


def test_jointly_trained_models_match_separately_trained_models(spark, data):
    settings = replace(SHALLOW, round_limit=7, patience=2)
    subsets = [("constant",), (), ("noise", "strong")]
    joint_models = fit_subsets(data, settings, subsets)
    assert [model.tree_count for model in joint_models[:2]] == [3, 0] and joint_models[
        2
    ].tree_count > 3
    assert get_tree_nodes(spark, joint_models[2]).equals(
        get_tree_nodes(spark, *fit_subsets(data, settings, subsets[2:]))
    )


def test_default_model_subsamples_rows_and_is_calibrated(training, data):
    model = fit(data, MAIN)
    sample_sizes = [tree.rows[1] for tree in model.trees]
    assert (np.mean(sample_sizes), np.std(sample_sizes)) == approx(
        (0.9 * 1500, (0.09 * 1500) ** 0.5), abs=3
    )
    scored_pdf = model.score(training).toPandas()
    assert scored_pdf.prob.mean() == approx(scored_pdf.label.mean(), abs=0.01)
    assert scored_pdf.prob.min() < 0.1 and scored_pdf.prob.max() > 0.8


def test_importance_counts_every_split_once(model):
    importance = model.split_importance()
    assert sum(importance.values()) == sum(
        len(boosting_round.tree.nodes) // 2 for boosting_round in model.rounds
    )
    assert importance["constant"] == 0
    assert importance["strong"] > importance["noise"]


def test_save_and_load_preserves_predictions(spark, model, holdout, tmp_path):
    assert not RedemptionModel.is_saved(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert RedemptionModel.is_saved(spark, str(tmp_path))
    assert probabilities(
        RedemptionModel.load(spark, str(tmp_path)), holdout
    ) == probabilities(model, holdout)


@pytest.mark.parametrize(
    ("rows", "inputs", "rate"),
    [
        ("false", INPUTS, 0.5),
        ("label = 1", INPUTS, 1.0),
        ("true", (), approx(0.38, abs=0.05)),
    ],
)
def test_degenerate_training_data_predicts_base_rate(
    spark, training, holdout, tmp_path, rows, inputs, rate
):
    train(training.where(rows), inputs, FAST_SETTINGS).save(spark, str(tmp_path))
    assert list(
        set(probabilities(RedemptionModel.load(spark, str(tmp_path)), holdout).values())
    ) == [rate]


def test_per_round_auc_matches_model_trained_for_that_many_rounds(data, holdout):
    settings = replace(MAIN, max_depth=3, learning_rate=0.3, block_rounds=3)
    aucs = fit(
        data,
        settings.limited_to(5),
        watched=BinnedDataset.of(holdout, INPUTS, data.bins),
    ).aucs
    for round_no in (1, 4, 5):
        scored_pdf = fit(data, settings.limited_to(round_no)).score(holdout).toPandas()
        assert aucs[round_no - 1] == approx(
            rank_sum_auc(scored_pdf.prob, scored_pdf.label), abs=1e-12
        )
    assert len(aucs) == 5


def test_find_best_rounds_breaks_ties_by_earliest_round():
    assert find_best_rounds([0.6, 0.7, 0.7, 0.65, 0.9]) == [1, 2, 2, 2, 5]
    assert find_best_rounds([]) == []


@pytest.mark.parametrize(
    ("gains_at", "stop"), [((), 51), ((51,), 101), ((52,), 51), ((37, 60, 109), 159)]
)
def test_auc_improvement_resets_patience_and_no_extra_trees_are_grown(
    data, monkeypatch, gains_at, stop
):
    grow_calls, original_grow = [], SplitSearch.grow

    def fake_aucs(_, blocks, skipped):
        rounds = range(
            len(grow_calls) + skipped - len(blocks[0]) + 1, len(grow_calls) + 1
        )
        return [0.6 + round_no / 1000 * (round_no in gains_at) for round_no in rounds]

    monkeypatch.setattr(
        SplitSearch,
        "grow",
        lambda search: grow_calls.append(search) or original_grow(search),
    )
    monkeypatch.setattr(Shards, "aucs", fake_aucs)
    settings = replace(
        MAIN, max_depth=1, learning_rate=1e-6, block_rounds=100, round_limit=5000
    )
    assert fit(data, settings).tree_count == len(grow_calls) == stop


def test_training_stops_early_when_auc_plateaus(training):
    settings = replace(
        SHALLOW, input_share=1, level_share=1, round_limit=5000, patience=2
    )
    assert train(
        training.withColumn("strong", col("label")), INPUTS, settings
    ).aucs == [1.0, 1.0, 1.0]


def test_learning_curve_is_empty_for_single_class_data(training):
    assert train(training.where("label = 0"), INPUTS, MAIN).aucs == []


def test_validation_set_triggers_early_stopping_when_overfitting(data, holdout):
    settings = replace(
        MAIN, learning_rate=0.3, block_rounds=3, round_limit=30, patience=5
    )
    aucs = fit(
        data, settings, watched=BinnedDataset.of(holdout, INPUTS, data.bins)
    ).aucs
    assert len(aucs) == find_best_rounds(aucs)[-1] + 5 < fit(data, settings).tree_count


@pytest.mark.parametrize("round_limit", [0, 5001])
def test_out_of_range_round_limit_is_rejected(round_limit):
    with pytest.raises(ValueError, match="round_limit"):
        MAIN.limited_to(round_limit)
