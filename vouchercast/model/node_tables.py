"""Serialize trees to and from a flat table with one row per round and node.

A node routes a row to its left child if the value of ``feature_name`` is below ``threshold``, otherwise to its right.
The row's margin is ``base_margin`` plus the ``leaf_value`` that it reaches in each round.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from vouchercast.model.rounds import BoostingRound
from vouchercast.model.trees import NO_SPLIT, Tree

_NODES_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("round_no", "node_id", "parent_id"), pa.int32()),
        "feature_name": pa.string(),
        "threshold": pa.float64(),
        "drawn_rows": pa.int64(),
        **dict.fromkeys(
            ("residual", "weight", "leaf_value", "base_margin", "train_auc"),
            pa.float64(),
        ),
    }
)


def node_table(
    spark: SparkSession,
    inputs: Sequence[str],
    base_margin: float,
    rounds: Sequence[BoostingRound],
    first_round: int,
) -> DataFrame:
    """Build a DataFrame of the nodes in ``rounds``, each with its training row count, residual and weight.

    The Spark driver retains objects for every input row, so it is given one row per round for the executors to explode.
    """
    feature_names = pa.array(inputs, pa.string())
    batches = []
    for round_no, boosting_round in enumerate(rounds, first_round):
        tree, nodes = boosting_round.tree, boosting_round.tree.nodes
        is_leaf = tree.inputs[nodes] == NO_SPLIT
        parents = tree.parents[nodes]
        constants = {
            "round_no": round_no,
            "base_margin": base_margin,
            "train_auc": boosting_round.auc,
        }
        columns = {
            **{name: np.full(len(nodes), value) for name, value in constants.items()},
            "node_id": nodes,
            "parent_id": pa.array(parents, pa.int32(), mask=parents == 0),
            "feature_name": feature_names.take(
                pa.array(tree.inputs[nodes], mask=is_leaf)
            ),
            "threshold": pa.array(tree.thresholds[nodes], mask=is_leaf),
            "drawn_rows": tree.rows[nodes],
            "residual": tree.residuals[nodes],
            "weight": tree.weights[nodes],
            "leaf_value": pa.array(tree.steps[nodes], mask=~is_leaf),
        }
        batches.append(pa.record_batch(columns, _NODES_ARROW_SCHEMA))
    fields = [
        column.combine_chunks()
        for column in pa.Table.from_batches(batches, _NODES_ARROW_SCHEMA).columns
    ]
    offsets = np.cumsum([0, *map(len, batches)], dtype=np.int32)
    nodes_by_round = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _NODES_ARROW_SCHEMA.names)
    )
    return spark.createDataFrame(pa.table({"nodes": nodes_by_round})).select(
        inline("nodes")
    )


def export_level_wise(nodes_df: DataFrame) -> DataFrame:
    """Format level-wise trees for export. Node ``n`` has children ``2n`` and ``2n + 1``, so parents are implicit."""
    return nodes_df.drop("parent_id")


def export_leaf_wise(nodes_df: DataFrame, leaf_penalty: float) -> DataFrame:
    """Format leaf-wise trees for export, adding the ``gain`` of each split. Assumes a base margin of 0."""
    score = col("residual") * col("residual") / (col("weight") + leaf_penalty)
    children_df = nodes_df.groupBy("round_no", col("parent_id").alias("node_id")).agg(
        F.sum(score).alias("merit_below")
    )
    return nodes_df.join(children_df, ["round_no", "node_id"], "left").select(
        "round_no",
        "node_id",
        "parent_id",
        "feature_name",
        "threshold",
        col("drawn_rows").alias("row_count"),
        "residual",
        "weight",
        (col("merit_below") - score).alias("gain"),
        "leaf_value",
    )


def parse_boosting_rounds(
    nodes: pa.Table, inputs: Sequence[str]
) -> tuple[BoostingRound, ...]:
    """Parse boosting rounds from a node table or either export format, regardless of row order.

    Raises ``ValueError`` if a tree has missing or extra nodes.
    """
    nodes = nodes.sort_by([("round_no", "ascending"), ("node_id", "ascending")])
    feature_indices = (
        pc.index_in(nodes["feature_name"], pa.array(inputs, pa.string()))
        .fill_null(NO_SPLIT)
        .to_numpy()
    )
    numeric_cols = [name for name in nodes.column_names if name != "feature_name"]
    columns = dict.fromkeys(
        ("drawn_rows", "residual", "weight", "train_auc"), np.zeros(len(nodes))
    )
    columns |= {"parent_id": nodes["node_id"].to_numpy() // 2}
    columns |= {name: nodes[name].fill_null(0).to_numpy() for name in numeric_cols}
    rounds = []
    for round_no, start, count in zip(
        *np.unique(columns["round_no"], return_index=True, return_counts=True)
    ):
        group = {
            name: values[start : start + count] for name, values in columns.items()
        }
        ids = group["node_id"]
        tree = Tree.stump(ids[-1] | 1)
        tree.inputs[ids], tree.thresholds[ids] = (
            feature_indices[start : start + count],
            group["threshold"],
        )
        tree.lefts[group["parent_id"]] = ids // 2 * 2
        tree.rows[ids], tree.residuals[ids], tree.weights[ids] = (
            group["drawn_rows"],
            group["residual"],
            group["weight"],
        )
        tree.steps[ids] = group["leaf_value"]
        if not np.array_equal(tree.nodes, ids):
            raise ValueError(f"The nodes of round {round_no} do not form a tree")
        rounds.append(BoostingRound(tree, float(group["train_auc"][0])))
    return tuple(rounds)
