"""Select the best root-to-leaf paths in reply trees using pointer jumping (self-joins that double the hop distance).

Only ids and scores are joined, so message text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nanvl, row_number, struct

from vouchercast.llm.frames import look_up, settle
from vouchercast.operators.skew import HotKeys, find_hot_keys
from vouchercast.sources.storage import join_path, passing_folder

# A left join with the same signature as ``look_up``.
_JoinFunction = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def message_precedence() -> Column:
    """Return the sort key for deduplicating messages. Its minimum has the highest score, then the lowest parent id."""
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    return struct((-score).alias("cost"), "parent_id")


def find_large_trees(messages: DataFrame) -> HotKeys:
    """Return the ``tree_id`` hot keys, which have too many rows for a single task."""
    (hot_keys,) = find_hot_keys(messages, [("tree_id",)]).values()
    return hot_keys


def select_best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on the top-ranked paths of each tree, one row per path and message.

    ``messages`` must have ``tree_id``, ``message_id``, ``parent_id`` and ``score``. ``path_score`` is the mean
    score of a path's ``n_turns`` messages, treating null and NaN as 0. ``path_rank`` starts at 1 and orders paths
    by descending score, then descending length, then ``leaf_id``. ``turn`` starts at 0 at the root.

    A message is a root if its parent is null or missing from its tree, so a tree may have several roots. Messages
    in or below a cycle have no root and are dropped. Null is a valid tree or message id. Rows with the same ids
    are deduplicated by ``message_precedence``.
    """
    deduplicated = messages.groupBy("tree_id", "message_id").agg(
        F.min(message_precedence()).alias("chosen")
    )
    edges = deduplicated.selectExpr(
        "struct(tree_id, message_id) AS node",
        "if(chosen.parent_id IS NULL, NULL, struct(tree_id, chosen.parent_id AS message_id)) AS above",
        "1L AS length",
        "-chosen.cost AS total",
    )
    with passing_folder(messages.sparkSession) as temp_dir:
        edges = settle(edges, join_path(temp_dir, "links"))
        # Rows per join key are bounded by tree size, so per-round skew detection is only needed for large trees.
        join_fn = (
            look_up if find_large_trees(edges.select("node.tree_id")) else _left_join
        )
        jump_tables = _build_jump_tables(edges, join_fn, temp_dir)
        path_nodes = _expand_paths_to_root(
            _select_best_leaves(jump_tables, paths_per_tree),
            jump_tables,
            join_fn,
            temp_dir,
        )
        return settle(
            path_nodes.select(
                "node.tree_id",
                "leaf_id",
                "path_rank",
                "path_score",
                "n_turns",
                "turn",
                "node.message_id",
            )
        )


def _left_join(
    rows: DataFrame, table: DataFrame, key: str, _spread_by: str
) -> DataFrame:
    return rows.join(table, key, "left")


def _build_jump_tables(
    edges: DataFrame, join_fn: _JoinFunction, temp_dir: str
) -> list[DataFrame]:
    """Build the jump tables, where table ``k`` maps each node to its ancestor ``2**k`` levels up (``above``).

    ``length`` and ``total`` are the node count and score sum up to that ancestor. ``above`` is null once a jump
    passes the root, and later tables omit the node. If a round resolves no new nodes, only cycles remain.
    """
    jump_tables, previous_count = [edges], None
    while (
        count := (unresolved := jump_tables[-1].filter("above IS NOT NULL")).count()
    ) not in (0, previous_count):
        next_hops = (
            _select_rooted_nodes(jump_tables)
            .union(unresolved)
            .selectExpr("node AS above", "struct(above, length, total) AS further")
        )
        next_table = join_fn(unresolved, next_hops, "above", "node").selectExpr(
            "node",
            "further.above",
            "length + coalesce(further.length, 0) AS length",
            "total + coalesce(further.total, 0) AS total",
        )
        jump_tables.append(
            settle(next_table, join_path(temp_dir, f"jumps-{len(jump_tables)}"))
        )
        previous_count = count
    return jump_tables


def _select_rooted_nodes(jump_tables: list[DataFrame]) -> DataFrame:
    """Return the nodes resolved to a root, with the ``length`` and ``total`` of the full path."""
    return reduce(DataFrame.union, jump_tables).filter("above IS NULL")


def _select_best_leaves(jump_tables: list[DataFrame], paths_per_tree: int) -> DataFrame:
    """Return the leaf of each top-ranked path. Spark applies the per-tree limit in each task before the shuffle."""
    parents = jump_tables[0].selectExpr("above AS node", "true AS answered").distinct()
    # An anti-join would be pushed down into the union and rescan all parents for each jump table.
    leaves = (
        _select_rooted_nodes(jump_tables)
        .join(parents, "node", "left")
        .filter("answered IS NULL")
    )
    paths = leaves.selectExpr(
        "node",
        "node.message_id AS leaf_id",
        "total / length AS path_score",
        "length AS n_turns",
        "length - 1 AS turn",
    )
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        desc("path_score"), desc("turn"), "leaf_id"
    )
    return paths.withColumn("path_rank", row_number().over(rank_window)).filter(
        col("path_rank") <= paths_per_tree
    )


def _expand_paths_to_root(
    leaves: DataFrame,
    jump_tables: list[DataFrame],
    join_fn: _JoinFunction,
    temp_dir: str,
) -> DataFrame:
    """Expand leaves into full paths. Each round jumps from all nodes found so far, at half the previous distance."""
    path_nodes = settle(leaves, join_path(temp_dir, "leaves"))
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        eligible = path_nodes.filter(col("turn") >= 2**level)
        joined = join_fn(
            eligible,
            jump_table.filter("above IS NOT NULL").select("node", "above"),
            "node",
            "leaf_id",
        )
        ancestors = joined.withColumns(
            {"node": col("above"), "turn": col("turn") - 2**level}
        ).drop("above")
        path_nodes = path_nodes.unionByName(
            settle(ancestors, join_path(temp_dir, f"steps-{level}"))
        )
    return path_nodes
