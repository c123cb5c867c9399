"""Hyperparameters for gradient-boosted tree models."""

from __future__ import annotations

from dataclasses import dataclass, replace

MAX_ROUND_LIMIT = 5000

# With the main settings, out-of-time AUC has nearly plateaued by this round; see ``validation_early_stop``.
DEFAULT_ROUND_LIMIT = 400


@dataclass(frozen=True, kw_only=True)
class BoostingSettings:
    """Boosting hyperparameters. Trees grow level-wise up to ``max_depth`` or leaf-wise up to ``max_leaves``.

    Each tree samples ``row_share`` of the rows and ``input_share`` of the features, and each level samples
    ``level_share`` of the tree's features. A leaf's value is ``learning_rate * residual / (weight + leaf_penalty)``.
    Margins start at ``base_margin``, which defaults to the log-odds of the base rate. Training stops at
    ``round_limit`` trees, or early after ``patience`` rounds without an improvement in AUC.

    Splits for ``block_rounds`` consecutive trees are found in shared passes over the data, using the margins from the
    start of the block. Each tree's sums, leaf values and AUC still account for all earlier trees. The quality loss is
    small while ``block_rounds * learning_rate`` is below 1. With ``block_rounds=1``, every split uses current margins.
    """

    learning_rate: float
    max_depth: int | None = None
    max_leaves: int | None = None
    row_share: float = 1.0
    input_share: float = 1.0
    level_share: float = 1.0
    leaf_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    min_split_gain: float = 0.0
    base_margin: float | None = None
    block_rounds: int = 1
    round_limit: int = DEFAULT_ROUND_LIMIT
    patience: int = 50
    seed: int = 2016

    def __post_init__(self) -> None:
        if not 1 <= self.round_limit <= MAX_ROUND_LIMIT:
            raise ValueError(
                f"round_limit must lie between 1 and {MAX_ROUND_LIMIT}, not {self.round_limit}"
            )
        if bool(self.max_depth) == bool(self.max_leaves):
            raise ValueError("Give either max_depth or max_leaves")
        if (
            min(
                self.patience,
                self.max_depth or self.max_leaves,
                self.min_leaf_weight,
                self.block_rounds,
            )
            <= 0
        ):
            raise ValueError(
                f"patience, the size of a tree, min_leaf_weight and block_rounds must be positive: {self}"
            )

    def limited_to(self, round_limit: int) -> BoostingSettings:
        """Return a copy of these settings with the given round limit."""
        return replace(self, round_limit=round_limit)


# Two presets: deep trees with a low learning rate, and shallow trees with a high one.
MAIN = BoostingSettings(
    max_depth=5,
    learning_rate=0.01,
    row_share=0.9,
    input_share=0.7,
    level_share=0.7,
    block_rounds=40,
)
SHALLOW = BoostingSettings(
    max_depth=2,
    learning_rate=0.1,
    row_share=0.7,
    input_share=0.763,
    level_share=0.71,
    leaf_penalty=11,
    min_leaf_weight=1.04,
    min_split_gain=0.22,
    block_rounds=4,
)
PARAMETER_SETS = {"main": MAIN, "shallow": SHALLOW}

# A fixed number of trees with no row or feature subsampling, starting from a probability of 0.5.
LEAF_WISE = BoostingSettings(
    max_leaves=31,
    learning_rate=0.1,
    min_split_gain=1e-6,
    base_margin=0.0,
    round_limit=100,
    patience=MAX_ROUND_LIMIT,
)
