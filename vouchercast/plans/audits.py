"""Jobs that audit the logs and splits before model training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vouchercast.operators.quality import (
    compute_gap_distribution,
    compute_log_quality,
    find_duplicate_receipts,
)
from vouchercast.operators.slices import STANDARD_SPLITS, Split
from vouchercast.operators.split_audits import (
    compute_coverage_by_grain,
    audit_outcome_leakage,
)
from vouchercast.plans.inputs import (
    get_source_tables,
    read_receipts,
    read_slices,
    read_web_actions,
)
from vouchercast.sources.sizing import sized_for
from vouchercast.sources.tables import (
    SCORING_RECEIPTS,
    STORE_LOG,
    WEB_LOG,
    Source,
    read_table,
)


def log_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates, unparseable values and inconsistent rows in each of the three raw logs.

    Other jobs silently treat unparseable values as missing; this report surfaces them. Counts
    include duplicate rows, and a row can be counted in several columns.
    """
    reports = (
        compute_log_quality(
            read_table(spark, source, name), web=name == WEB_LOG
        ).select(lit(name).alias("log_name"), "*")
        for name in (STORE_LOG, SCORING_RECEIPTS, WEB_LOG)
    )
    return reduce(DataFrame.unionByName, reports)


def duplicate_receipt_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find score file keys that match multiple log rows, and flag those with conflicting labels.

    Score files are keyed only by user, coupon and date, so they cannot distinguish these rows. ``copies``
    counts a key's rows, ``variants`` counts its distinct rows after parsing, and ``conflicting`` is true
    if both labels occur.
    """
    return find_duplicate_receipts(
        read_receipts(sized_for(spark, source, STORE_LOG), source)
    )


def redemption_gap_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Report the distribution of days to redeem by offer type, showing what the 15-day label excludes.

    ``redeemed_by_then`` is the cumulative redemption count up to and including each gap. It is also
    reported as a share of the offer type's redemptions and of all its receipts.
    """
    return compute_gap_distribution(read_receipts(spark, source))


def history_coverage(
    spark: SparkSession, source: Source, splits: Sequence[Split] = STANDARD_SPLITS
) -> DataFrame:
    """Report, per split and grain, how many label rows have matching history rather than zero-filled features.

    A zero feature can be a true zero or missing history. A label row is covered if a history row with a coupon
    matches on the grain's keys or, for the ``online`` grain, if its user appears anywhere in the web log.
    """
    spark = sized_for(spark, source, *get_source_tables(splits))
    return compute_coverage_by_grain(
        read_slices(spark, source, splits), read_web_actions(spark, source), splits
    )


def outcome_leak_audit(
    spark: SparkSession, source: Source, splits: Sequence[Split] = STANDARD_SPLITS
) -> DataFrame:
    """Measure leakage into each split's features from events in or after its label window.

    Leakage makes backtests overstate live performance. The ``future_`` columns count the leaked
    events, and the ``_affected`` columns count the label rows whose user has at least one.
    """
    return audit_outcome_leakage(
        read_slices(spark, source, splits), read_web_actions(spark, source), splits
    )
