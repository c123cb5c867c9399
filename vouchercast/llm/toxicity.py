"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from vouchercast.llm.batches import slices
from vouchercast.llm.frames import (
    document_key,
    select_keyed_texts,
    look_up,
    pack_columns,
    settle,
    unpack_columns,
    utf8_bytes,
)
from vouchercast.llm.text_cnn import TextCnn, train_cnn

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings. The network is trained in a single task on a sample of labelled documents.

    Per label, the sample has at most ``sample_documents`` untruncated texts totalling at most ``sample_bytes``. One in
    ``withhold_one_in`` texts is held out from training, because scores on training examples would be overconfident.
    All labelled holdout texts are used to calibrate thresholds, for languages with at least
    ``min_calibration_documents`` per label.
    """

    sample_documents: int = 8000
    sample_bytes: int = 24 * 2**20
    withhold_one_in: int = 5
    min_calibration_documents: int = 30
    seed: int = 2016

    def withholds(self, key: Column) -> Column:
        """Return whether ``key`` is in the calibration holdout set. Duplicate texts are assigned to the same split."""
        return pmod(key.text_hash, lit(self.withhold_one_in)) == 0


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and return ``score``, ``threshold`` and ``rejected`` for each row.

    The result also includes ``key``, ``doc_id`` and ``lang``. Scores depend only on the text, and null text is scored
    as empty. A null ``lang`` is treated as its own language. Labels other than 0 or 1 and labels with no matching
    document are ignored; conflicting labels resolve to toxic. If there are no toxic labels, nothing is rejected.
    """
    valid_labels, network = _fit_classifier(documents, labels, settings)
    scored_df = settle(score_toxicity(documents, network))
    return _with_thresholds(
        scored_df.withColumn("language", _language_join_key()),
        scored_df,
        valid_labels,
        settings,
    ).selectExpr(
        "key", "doc_id", "lang", "score", "threshold", "score >= threshold AS rejected"
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the rows of ``documents`` that ``classify_toxicity`` does not reject, preserving all columns.

    Thresholds are materialized first, so each text is scored and filtered in the task that reads it.
    """
    valid_labels, network = _fit_classifier(documents, labels, settings)
    holdout_df = score_toxicity(
        documents.filter(settings.withholds(document_key())), network
    )
    packed_df = _with_thresholds(
        pack_columns(documents, key=document_key(), language=_language_join_key()),
        holdout_df,
        valid_labels,
        settings,
    )
    return unpack_columns(
        packed_df.filter(
            _make_scoring_udf(documents.sparkSession, network)(utf8_bytes("row.text"))
            < col("threshold")
        )
    )


def _language_join_key() -> Column:
    """Build a null-safe join key by wrapping ``lang`` in a struct."""
    return struct(col("lang").cast("string").alias("lang"))


def _fit_classifier(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, TextCnn]:
    """Return one valid label per document and the network trained on documents outside the holdout set."""
    binary_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = settle(
        binary_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
    )
    return valid_labels, fit_classifier(
        documents.filter(~settings.withholds(document_key())), valid_labels, settings
    )


def _with_thresholds(
    df: DataFrame,
    scored_df: DataFrame,
    valid_labels: DataFrame,
    settings: ToxicitySettings,
) -> DataFrame:
    """Add the ``threshold`` for each row's ``language``, calibrated on the holdout documents in ``scored_df``."""
    holdout_df = (
        scored_df.filter(settings.withholds(col("key")))
        .withColumn("language", _language_join_key())
        .join(valid_labels, "doc_id")
    )
    thresholds_df = settle(
        calibrate(holdout_df, "language", settings.min_calibration_documents)
    )
    return look_up(df, thresholds_df, "language", spread_by="key").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )


def fit_classifier(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> TextCnn:
    """Train on a bounded sample of labelled documents. ``labels`` must have one ``toxic`` of 0 or 1 per ``doc_id``."""
    sample_df = (
        sample_training_data(documents, labels, settings)
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    model_rows = sample_df.mapInArrow(
        partial(_train_partition, settings.seed), "weights binary"
    ).collect()
    return (
        TextCnn.from_bytes(model_rows[0].weights)
        if model_rows
        else train_cnn([], [], settings.seed)
    )


def _train_partition(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        labels += batch["toxic"].to_pylist()
    yield pa.record_batch({"weights": [train_cnn(texts, labels, seed).to_bytes()]})


def sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct labelled texts in hash order, up to the per-label document and byte limits."""
    texts_df = select_keyed_texts(documents)
    sizes_df = texts_df.select("key", "key.doc_id", length("text").alias("size"))
    deduped_df = settle(
        sizes_df.filter(col("size") <= settings.sample_bytes)
        .join(labels, "doc_id")
        .groupBy(xxhash64(lit(settings.seed), "key.text_hash").alias("draw"))
        .agg(
            F.min("key").alias("key"),
            F.max("size").alias("size"),
            F.max("toxic").alias("toxic"),
        )
    )
    clean_df, toxic_df = (
        deduped_df.filter(f"toxic = {label}")
        .orderBy("draw")
        .limit(settings.sample_documents)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    sample_df = (
        clean_df.union(toxic_df)
        .withColumn("total", cumulative_bytes)
        .filter(col("total") <= settings.sample_bytes)
    )
    return (
        texts_df.join(broadcast(sample_df), "key")
        .select("draw", "text", "toxic")
        .distinct()
    )


def score_toxicity(documents: DataFrame, network: TextCnn) -> DataFrame:
    """Score the full text of each row, returning ``key``, ``doc_id``, ``lang`` and ``score``."""
    score_col = _make_scoring_udf(documents.sparkSession, network)("text").alias(
        "score"
    )
    return select_keyed_texts(documents, col("lang").cast("string")).select(
        "key", "key.doc_id", "lang", score_col
    )


def _make_scoring_udf(
    spark: SparkSession, network: TextCnn
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps text bytes to a toxicity score."""
    broadcast_weights = spark.sparkContext.broadcast(network.to_bytes())

    @arrow_udf("double")
    def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TextCnn.from_bytes(broadcast_weights.value)
        for texts in text_arrays:
            batches = slices([pa.record_batch({"text": texts})], "text")
            yield pa.array(
                np.concatenate(
                    [model.scores(batch["text"].to_pylist()) for batch in batches]
                )
            )

    return score


def calibrate(labelled_df: DataFrame, group: str, min_documents: int) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimizes classification errors against ``toxic`` for each ``group``.

    Groups with fewer than ``min_documents`` of either label are omitted. Ties go to the threshold closest to 0.5.
    Scores are bucketed and counted before the shuffle.
    """
    score_bucket = least(
        floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
    )
    counts_df = labelled_df.groupBy(group, score_bucket.alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean")
    )
    candidates_df = counts_df.withColumn(
        "candidate", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    errors_df = candidates_df.groupBy(group, "candidate").agg(
        expr("sum(if(step >= candidate, clean, toxic)) AS errors"),
        expr("least(sum(toxic), sum(clean)) AS rarer"),
    )
    threshold = col("candidate") / THRESHOLD_STEPS
    sort_key = struct("errors", F.abs(threshold - DEFAULT_THRESHOLD), "candidate")
    best_threshold = min_by(threshold, sort_key).alias("threshold")
    return (
        errors_df.filter(col("rarer") >= min_documents)
        .groupBy(group)
        .agg(best_threshold)
    )
