"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from vouchercast.llm.frames import (
    document_key,
    look_up,
    pack_columns,
    settle,
    unpack_columns,
    utf8_bytes,
)

# By default, a source's weight is its size raised to this power, which upsamples small sources.
SIZE_EXPONENT = 0.5
SEED = 2016

# The Poisson tail mass beyond this many standard deviations is negligible at double precision.
_TAIL_DEVIATIONS = 10
_UNIFORM_BITS = 53


def build_mixture_plan(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    source_col: str = "source",
    size_exponent: float = SIZE_EXPONENT,
) -> DataFrame:
    """Compute ``source_bytes``, ``target_share`` and the ``repeat_rate`` needed to reach that share for each source.

    The target size of the mixture is ``epochs`` times the input text size in bytes. ``weights`` need not sum to 1:
    they are normalized over the sources that have text, and unlisted sources get weight 0. Null is treated as a
    regular source, keyed by ``None``. Sources with no text get a rate of 0.
    """
    if not all(
        0 <= number < math.inf for number in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    source_name = col("source")
    source_bytes = col("source_bytes")
    if weights is None:
        weight = F.pow(source_bytes, size_exponent)
    else:
        weight_cases = (
            when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    source_sizes = documents.groupBy(
        documents[source_col].cast("string").alias("source")
    ).agg(F.sum(length(utf8_bytes("text"))).alias("source_bytes"))
    sources = settle(
        source_sizes.withColumn("weight", when(source_bytes > 0, weight).otherwise(0.0))
    )
    total_bytes, total_weight = sources.agg(
        F.sum(source_bytes), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1)
    rate = share * (epochs * (total_bytes or 0)) / greatest(source_bytes, lit(1))
    return sources.select(
        source_name,
        source_bytes,
        share.alias("target_share"),
        rate.alias("repeat_rate"),
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean ``rate`` exceeds ``probability``.

    Probabilities are computed by recurrence and normalized by their sum to avoid underflow at any rate.
    """
    half_width = _TAIL_DEVIATIONS * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_count, ceil(rate + half_width))

    def accumulate_mass(threshold: Column) -> Column:
        """Sum the unnormalized probabilities and record the first count at which the sum exceeds ``threshold``."""
        initial = struct(
            lit(1.0).alias("term"),
            (0.0 - threshold).alias("excess"),
            min_count.alias("quantile"),
        )
        return aggregate(
            counts,
            initial,
            lambda acc, count: struct(
                (acc.term * rate / (count + 1)).alias("term"),
                (acc.excess + acc.term).alias("excess"),
                when(acc.excess + acc.term <= 0, count + 1)
                .otherwise(acc.quantile)
                .alias("quantile"),
            ),
        )

    return accumulate_mass(probability * accumulate_mass(lit(0.0)).excess).quantile


def mix_sources(
    documents: DataFrame,
    plan: DataFrame,
    source_col: str = "source",
    seed: int = SEED,
    details: bool = True,
) -> DataFrame:
    """Resample rows at the rates from ``build_mixture_plan`` and shuffle all copies globally.

    Each copy keeps its input columns. ``details`` adds the ``copy`` index, ``n_copies``, the source's
    ``target_share`` and ``repeat_rate``, and the ``shuffle_key`` used to sort the result. Counts and order are
    deterministic given ``seed`` and the documents, so they are stable across retries and partitioning. Rows with the
    same ID and text get the same count and keys, so they are adjacent in the output, in unspecified order. Rows with
    null text are sampled like any other row of their source. Sources missing from the plan are dropped.
    """
    packed = pack_columns(
        documents,
        origin=struct(documents[source_col].cast("string").alias("source")),
        draw=xxhash64(lit(seed), document_key()),
    )
    rates = plan.select(struct("source").alias("origin"), "target_share", "repeat_rate")
    uniform = shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / float(2**_UNIFORM_BITS)
    n_copies = poisson_quantile(coalesce("repeat_rate", lit(0.0)), uniform).cast("int")
    with_copy_counts = look_up(packed, rates, "origin", spread_by="draw").withColumn(
        "n_copies", n_copies
    )
    copies = with_copy_counts.select(
        "*", posexplode(array_repeat(lit(True), "n_copies")).alias("copy", "present")
    )
    shuffled = copies.withColumn("shuffle_key", xxhash64("draw", "copy")).orderBy(
        "shuffle_key"
    )
    detail_columns = (
        ("copy", "n_copies", "target_share", "repeat_rate", "shuffle_key")
        if details
        else ()
    )
    return unpack_columns(shuffled, *detail_columns)
