"""Synthetic training data with a known signal, and a reference replay of a model's boosting rounds."""

import random

import numpy as np
from pytest import approx

from tests.comparing import rank_sum_auc
from vouchercast.sources.reports import report_table

INPUTS = ("constant", "strong", "weak", "noise")


def make_synthetic_dataset(spark, seed):
    rand = random.Random(seed).random
    feature_rows = [(n, 1, rand(), rand(), rand()) for n in range(1500)]
    rows = [
        (*row, int(rand() < 0.7 * row[2] ** 2 + 0.3 * (row[3] > 0.5)))
        for row in feature_rows
    ]
    return report_table(
        spark,
        rows,
        "id int, constant int, strong double, weak double, noise double, label int",
    )


def get_tree_nodes(spark, model):
    """Return the model's node table as a pandas DataFrame, sorted by round and node ID."""
    return (
        model.node_table(spark)
        .toPandas()
        .sort_values(["round_no", "node_id"], ignore_index=True)
    )


def replay_boosting_rounds(nodes, train_pdf, settings):
    """Verify each round's node statistics, leaf values and AUC. Assumes training used no row subsampling.

    Yields each tree, the per-row residuals and weights (Hessians) before that round, and a row mask for each node.
    """
    margins = np.full(len(train_pdf), nodes.base_margin[0])
    for _, tree in nodes.groupby("round_no"):
        probability = 1 / (1 + np.exp(-margins))
        node_masks = {1: np.ones(len(train_pdf), bool)}
        gradient_stats = np.stack(
            [train_pdf.label - probability, probability * (1 - probability)]
        )
        for node in tree.itertuples():
            mask = node_masks[node.node_id]
            residual, weight = gradient_stats @ mask
            assert (node.drawn_rows, node.residual, node.weight) == approx(
                (mask.sum(), residual, weight), abs=1e-6
            )
            assert node.weight >= settings.min_leaf_weight
            if node.feature_name is None:
                assert node.leaf_value == settings.learning_rate * node.residual / (
                    node.weight + settings.leaf_penalty
                )
                margins = margins + mask * node.leaf_value
            else:
                goes_left = (train_pdf[node.feature_name] < node.threshold).to_numpy()
                node_masks |= zip(
                    tree.node_id[tree.parent_id == node.node_id],
                    (mask & goes_left, mask & ~goes_left),
                    strict=True,
                )
        if "train_auc" in tree:
            assert list(tree.train_auc.unique()) == [
                approx(rank_sum_auc(margins, train_pdf.label), abs=1e-12)
            ]
        yield tree, gradient_stats, node_masks
