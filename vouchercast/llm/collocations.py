"""Collocation mining: find phrases whose words co-occur far more often than they occur separately."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from vouchercast.llm.frames import look_up, settle, get_shuffle_partitions
from vouchercast.llm.phrase_counts import count_phrases
from vouchercast.operators.skew import Lookup, join_lookups, find_hot_keys

# Scores are Dice coefficients scaled to parts per million.
SCORE_SCALE = 1_000_000
# Maximum number of buckets whose top phrases are merged by a single ranking task.
BUCKETS_PER_RANKING = 64


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. The ``top`` highest-scoring ones
    are returned per language. A candidate is dropped if a longer candidate contains it and accounts for at least
    ``absorbing_percent`` of its occurrences. ``group_suffixes`` is the per-task memory budget, at about 300 bytes per
    suffix, and does not affect the result.
    """

    max_words: int = 4
    min_count: int = 30
    absorbing_percent: int = 80
    top: int = 2000
    group_suffixes: int = 2**18

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.max_words < 2:
            raise ValueError(
                f"All settings must be positive, and a phrase needs two words: {self}"
            )


def mine_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top phrases per ``lang``, as defined and counted by ``count_phrases``, with a 1-based ``rank``.

    A phrase that occurs ``count`` times can be split into two parts that occur ``left_count`` and ``right_count``
    times. Its ``score`` is ``2 * count / (left_count + right_count)``, scaled by ``SCORE_SCALE`` and rounded down, at
    the lowest-scoring split (the leftmost on ties). ``lang_words`` is the total word count of the language. Phrases
    with equal scores are ordered by descending count, then by UTF-8 byte order.

    Null and empty texts contribute nothing, long texts are not truncated, and duplicate rows are each counted. Empty
    input and languages without candidates produce no rows. Columns other than ``text`` and ``lang`` are ignored.
    """
    phrase_counts = count_phrases(
        documents, settings.max_words, settings.min_count, settings.group_suffixes
    )
    return rank_phrases(
        phrase_counts.withColumn("phrase", col("phrase").cast("string")), settings
    )


def rank_phrases(counts: DataFrame, settings: CollocationSettings) -> DataFrame:
    """Score and rank collocations like ``mine_collocations``, starting from a materialized table of phrase counts.

    Relies on every subphrase of a frequent phrase also being frequent, and therefore present in ``counts``.
    """
    candidates = counts.filter("n_words >= 2").withColumn("words", split("phrase", " "))
    scored = _find_weakest_split(
        settle(_drop_subsumed_phrases(candidates, settings)), counts
    )
    sort_order = desc("score"), desc("count"), "phrase"
    # Candidates may be skewed toward one language, so compute the top-k in stages over progressively fewer buckets.
    num_stages = math.ceil(
        math.log(get_shuffle_partitions(counts.sparkSession), BUCKETS_PER_RANKING)
    )
    for stage in range(num_stages, -1, -1):
        bucket = pmod(xxhash64("phrase"), lit(BUCKETS_PER_RANKING**stage))
        rank = (
            row_number()
            .over(Window.partitionBy("lang", bucket).orderBy(*sort_order))
            .cast("bigint")
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= settings.top)
    lang_totals = counts.filter("n_words = 0").selectExpr("lang", "count AS lang_words")
    return look_up(settle(scored), lang_totals, "lang", spread_by="phrase").select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )


def _subphrase(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start + 1, length), " ")


def _widen_count(column_name: str) -> Column:
    """Cast a count column to decimal so that multiplying it cannot overflow."""
    return col(column_name).cast("decimal(20, 0)")


def _drop_subsumed_phrases(
    candidates: DataFrame, settings: CollocationSettings
) -> DataFrame:
    subphrase_cols = [
        when(
            (col("n_words") > length) & (col("n_words") >= start + length),
            _subphrase(start, length),
        )
        for length in range(2, settings.max_words)
        for start in range(settings.max_words - length + 1)
    ]
    subphrases = candidates.select(
        "lang",
        explode(array(*subphrase_cols).cast("array<string>")).alias("phrase"),
        "count",
    )
    longer_counts = (
        subphrases.dropna(subset="phrase")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    not_subsumed = (
        _widen_count("longer_count") * 100
        < _widen_count("count") * settings.absorbing_percent
    )
    return (
        candidates.join(longer_counts, ["lang", "phrase"], "left")
        .fillna(0)
        .filter(not_subsumed)
        .drop("longer_count")
    )


def _find_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_pos = col("cut")
    splits = candidates.withColumn(
        "cut", explode(sequence(lit(1), col("n_words") - 1))
    ).select(
        "lang",
        "phrase",
        "count",
        split_pos,
        _subphrase(0, split_pos).alias("left"),
        _subphrase(split_pos, col("n_words")).alias("right"),
    )
    lookups = [
        Lookup(
            counts.selectExpr("lang", f"phrase AS {side}", f"count AS {side}_count"),
            ("lang", side),
        )
        for side in ("left", "right")
    ]
    # The join keys are skewed: a word such as "the" begins or ends a large fraction of all candidates.
    split_counts = join_lookups(
        splits,
        lookups,
        find_hot_keys(splits, [lookup.keys for lookup in lookups]),
        spread_by=["phrase"],
    )
    score = call_function(
        "div",
        _widen_count("count") * (2 * SCORE_SCALE),
        _widen_count("left_count") + _widen_count("right_count"),
    )
    weakest_split = F.min(
        struct(score.alias("score"), split_pos, "left_count", "right_count")
    ).alias("weakest")
    return (
        split_counts.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("lang", "phrase", "count", "weakest.*")
    )
