"""Train, score and persist the gradient-boosted redemption model."""

from __future__ import annotations

import logging
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from vouchercast.features.selection import input_array, to_input_matrix
from vouchercast.model.examples import BinnedDataset, validate_inputs
from vouchercast.model.logistic import log_odds, probabilities
from vouchercast.model.node_tables import node_table, parse_boosting_rounds
from vouchercast.model.rounds import Booster, BoostingRound, InitialModelState
from vouchercast.model.settings import BoostingSettings
from vouchercast.model.trees import Tree, predict_leaves
from vouchercast.sources.reports import report_table
from vouchercast.sources.storage import is_complete, join_path, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RedemptionModel:
    """A boosted tree ensemble and its feature names. An empty ensemble predicts the base margin for every row."""

    inputs: tuple[str, ...]
    base_margin: float
    rounds: tuple[BoostingRound, ...] = ()

    @property
    def trees(self) -> list[Tree]:
        """The tree from each boosting round."""
        return [boosting_round.tree for boosting_round in self.rounds]

    @property
    def tree_count(self) -> int:
        """The number of completed boosting rounds."""
        return len(self.rounds)

    @property
    def aucs(self) -> list[float]:
        """The evaluation AUC after each round."""
        return [boosting_round.auc for boosting_round in self.rounds]

    @property
    def final_auc(self) -> float | None:
        """The evaluation AUC of the full model, or None if no trees were trained."""
        return self.rounds[-1].auc if self.rounds else None

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add a column with the predicted probability of on-time redemption."""
        validate_inputs(df, self.inputs)

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(to_input_matrix(batch, len(self.inputs)))
            )

        return df.withColumn(output_col, predict(input_array(self.inputs)))

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict probabilities for a matrix of shape (n_features, n_samples)."""
        margins = np.full(feature_matrix.shape[1], self.base_margin)
        for tree in self.trees:
            margins += tree.steps.take(predict_leaves(tree.splits, feature_matrix))
        return probabilities(margins)

    def split_importance(self) -> dict[str, int]:
        """Return the number of splits on each feature."""
        counts = Counter(
            feature_idx for tree in self.trees for feature_idx in tree.inputs.tolist()
        )
        return {
            name: counts[feature_idx] for feature_idx, name in enumerate(self.inputs)
        }

    def node_table(self, spark: SparkSession, after_round: int = 0) -> DataFrame:
        """Return one row per round and node, with everything an external system needs for scoring."""
        return node_table(
            spark,
            self.inputs,
            self.base_margin,
            self.rounds[after_round:],
            after_round + 1,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The description table is written last and acts as the completion marker."""
        write_table(self.node_table(spark), join_path(path, "trees"))
        description = [(list(self.inputs), self.base_margin)]
        schema = "inputs array<string>, base_margin double"
        write_table(
            report_table(spark, description, schema), join_path(path, "description")
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully written model."""
        return is_complete(spark, join_path(path, "description"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RedemptionModel:
        """Load a model written by ``save``."""
        description = spark.read.parquet(join_path(path, "description")).first()
        nodes = spark.read.parquet(join_path(path, "trees")).toArrow()
        return cls(
            tuple(description.inputs),
            description.base_margin,
            parse_boosting_rounds(nodes, description.inputs),
        )


def predict_probabilities(models: Sequence[RedemptionModel], df: DataFrame) -> Column:
    """Return an array column with one probability per model. Shared features are passed to the UDF only once."""
    inputs = list(dict.fromkeys(name for model in models for name in model.inputs))
    feature_indices = [
        [inputs.index(name) for name in model.inputs] for model in models
    ]
    validate_inputs(df, inputs)

    @arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        values = to_input_matrix(batch, len(inputs))
        scores = np.stack(
            [
                model.probabilities(values[idx])
                for model, idx in zip(models, feature_indices)
            ],
            axis=1,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(models), scores.ravel()
        )

    return predict(input_array(inputs))


def train(
    df: DataFrame, inputs: Sequence[str], settings: BoostingSettings
) -> RedemptionModel:
    """Bin a materialized, labelled dataset and fit a model on it."""
    return fit(BinnedDataset.of(df, inputs), settings)


def fit(
    data: BinnedDataset,
    settings: BoostingSettings,
    watched: BinnedDataset | None = None,
) -> RedemptionModel:
    """Train a new model to completion on all features."""
    return fit_subsets(data, settings, [data.inputs], watched)[0]


def fit_subsets(
    data: BinnedDataset,
    settings: BoostingSettings,
    subsets: Sequence[Sequence[str]],
    watched: BinnedDataset | None = None,
) -> list[RedemptionModel]:
    """Train a new model to completion on each feature subset. All models share the same passes over the data."""
    return deque(
        boost(
            data,
            settings,
            [initialize_model(data, settings, inputs) for inputs in subsets],
            watched,
        ),
        1,
    ).pop()


def initialize_model(
    data: BinnedDataset, settings: BoostingSettings, inputs: Sequence[str]
) -> RedemptionModel:
    """Create a model with a base margin and no trees."""
    base_margin = (
        log_odds(data.base_rate)
        if settings.base_margin is None
        else settings.base_margin
    )
    return RedemptionModel(tuple(inputs), base_margin)


def boost(
    data: BinnedDataset,
    settings: BoostingSettings,
    models: Sequence[RedemptionModel],
    watched: BinnedDataset | None = None,
) -> Iterator[list[RedemptionModel]]:
    """Add one tree per round to each model until it reaches the round limit or stops early on AUC.

    Yields the initial models, then the updated models after each batch of rounds. The exact AUC is computed for every
    round, on the ``watched`` evaluation set if given and otherwise on the training data. Both must use the same bins.
    A round only starts once early stopping cannot rule it out, so no tree is regrown or discarded.
    """
    models = list(models)
    yield list(models)
    if not (data.has_both_labels and (watched or data).has_both_labels):
        log.warning(
            "Nothing to learn from %d rows with %d positives",
            data.row_count,
            data.positives,
        )
        return

    def get_stop_round(model_idx: int) -> int:
        best_round = max(find_best_rounds(models[model_idx].aucs), default=1)
        return min(settings.round_limit, best_round + settings.patience)

    model_indices = [
        i
        for i, model in enumerate(models)
        if model.inputs and model.tree_count < get_stop_round(i)
    ]
    if not model_indices:
        return
    initial_states = [
        InitialModelState(models[i].inputs, models[i].base_margin, models[i].trees)
        for i in model_indices
    ]
    with closing(Booster(data, settings, initial_states, watched)) as booster:
        active = dict(enumerate(model_indices))
        while active:
            for booster_idx, rounds in booster.advance(
                active, min(map(get_stop_round, active.values()))
            ).items():
                model = models[model_indices[booster_idx]]
                models[model_indices[booster_idx]] = replace(
                    model, rounds=(*model.rounds, *rounds)
                )
                log.info(
                    "AUC after round %d: %.6f", booster.round_count, rounds[-1].auc
                )
            yield list(models)
            active = {
                booster_idx: i
                for booster_idx, i in active.items()
                if booster.round_count < get_stop_round(i)
            }


def find_best_rounds(aucs: Sequence[float]) -> list[int]:
    """For each round, return the earliest round with the best AUC so far. Round numbers are 1-based."""
    return list(
        accumulate(
            range(1, len(aucs) + 1),
            lambda best, curr: curr if aucs[curr - 1] > aucs[best - 1] else best,
        )
    )
