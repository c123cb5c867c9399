"""Tests that every job with an exact result matches its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from vouchercast.operators import skew
from vouchercast.plans import (
    audits,
    audits_sql,
    backfills,
    backfills_sql,
    feeds,
    feeds_sql,
    history_features,
    history_features_sql,
    logs,
    logs_sql,
    resumable,
    resumable_sql,
    scores,
    scores_sql,
    window_features,
    window_features_sql,
)
from vouchercast.streaming import counters, counters_sql, ingest, ingest_sql

SQL_BY_JOB = {
    logs.normalized_store_log: logs_sql.NORMALIZED_STORE_LOG,
    logs.normalized_scoring_receipts: logs_sql.NORMALIZED_SCORING_RECEIPTS,
    logs.normalized_web_log: logs_sql.NORMALIZED_WEB_LOG,
    logs.time_slices: logs_sql.TIME_SLICES,
    logs.receipt_calendar_flags: logs_sql.RECEIPT_CALENDAR_FLAGS,
    logs.long_history_slices: logs_sql.LONG_HISTORY_SLICES,
    history_features.user_history_features: history_features_sql.USER_HISTORY_FEATURES,
    history_features.merchant_history_features: history_features_sql.MERCHANT_HISTORY_FEATURES,
    history_features.coupon_history_features: history_features_sql.COUPON_HISTORY_FEATURES,
    history_features.user_merchant_history_features: history_features_sql.USER_MERCHANT_HISTORY_FEATURES,
    history_features.user_coupon_history_features: history_features_sql.USER_COUPON_HISTORY_FEATURES,
    history_features.merchant_coupon_history_features: history_features_sql.MERCHANT_COUPON_HISTORY_FEATURES,
    history_features.user_discount_history_features: history_features_sql.USER_DISCOUNT_HISTORY_FEATURES,
    history_features.web_user_features: history_features_sql.WEB_USER_FEATURES,
    history_features.user_merchant_affinity: history_features_sql.USER_MERCHANT_AFFINITY,
    history_features.user_discount_profile: history_features_sql.USER_DISCOUNT_PROFILE,
    history_features.user_distance_profile: history_features_sql.USER_DISTANCE_PROFILE,
    history_features.user_threshold_profile: history_features_sql.USER_THRESHOLD_PROFILE,
    history_features.user_redemption_breadth: history_features_sql.USER_REDEMPTION_BREADTH,
    history_features.user_calendar_profile: history_features_sql.USER_CALENDAR_PROFILE,
    history_features.user_daily_activity: history_features_sql.USER_DAILY_ACTIVITY,
    history_features.user_purchase_mix: history_features_sql.USER_PURCHASE_MIX,
    history_features.user_merchant_redemption_profile: history_features_sql.USER_MERCHANT_REDEMPTION_PROFILE,
    history_features.merchant_discount_profile: history_features_sql.MERCHANT_DISCOUNT_PROFILE,
    history_features.merchant_distance_profile: history_features_sql.MERCHANT_DISTANCE_PROFILE,
    history_features.merchant_redemption_breadth: history_features_sql.MERCHANT_REDEMPTION_BREADTH,
    history_features.merchant_calendar_profile: history_features_sql.MERCHANT_CALENDAR_PROFILE,
    history_features.plain_purchase_counts: history_features_sql.PLAIN_PURCHASE_COUNTS,
    window_features.window_receipt_mix: window_features_sql.WINDOW_RECEIPT_MIX,
    window_features.window_first_last_flags: window_features_sql.WINDOW_FIRST_LAST_FLAGS,
    window_features.window_offer_popularity: window_features_sql.WINDOW_OFFER_POPULARITY,
    window_features.window_user_profile: window_features_sql.WINDOW_USER_PROFILE,
    window_features.window_user_merchant_profile: window_features_sql.WINDOW_USER_MERCHANT_PROFILE,
    window_features.window_same_day_counts: window_features_sql.WINDOW_SAME_DAY_COUNTS,
    window_features.window_merchant_profile: window_features_sql.WINDOW_MERCHANT_PROFILE,
    window_features.window_coupon_distance: window_features_sql.WINDOW_COUPON_DISTANCE,
    resumable.resumable_dataset_build: resumable_sql.DATASET_CONTROL_TOTALS,
    scores.blend_scores: scores_sql.BLEND_SCORES,
    scores.score_auc: scores_sql.SCORE_AUC,
    scores.coupon_auc: scores_sql.COUPON_AUC,
    scores.blend_weight_search: scores_sql.BLEND_WEIGHT_SEARCH,
    scores.model_pair_significance: scores_sql.AUC_DIFFERENCES,
    scores.score_calibration: scores_sql.SCORE_CALIBRATION,
    scores.score_file_reconciliation: scores_sql.SCORE_FILE_FINDINGS,
    audits.log_quality_report: audits_sql.LOG_QUALITY_REPORT,
    audits.history_coverage: audits_sql.HISTORY_COVERAGE,
    audits.outcome_leak_audit: audits_sql.OUTCOME_LEAK_AUDIT,
    audits.duplicate_receipt_audit: audits_sql.DUPLICATE_RECEIPT_AUDIT,
    audits.redemption_gap_distribution: audits_sql.REDEMPTION_GAP_DISTRIBUTION,
    backfills.incremental_merchant_features: backfills_sql.MERCHANT_FEATURE_CHANGES,
    backfills.rolling_window_features: backfills_sql.ROLLING_WINDOW_FEATURES,
    backfills.trailing_receipt_features: backfills_sql.TRAILING_RECEIPT_FEATURES,
    feeds.load_csv_feeds: feeds_sql.LOADED_LINES,
    feeds.csv_feed_quarantine: feeds_sql.QUARANTINED_LINES,
    feeds.receipt_state_upsert: feeds_sql.CURRENT_RECEIPTS,
    ingest.stream_csv_feed_load: ingest_sql.FILE_STATS,
    ingest.stream_labelled_receipts: ingest_sql.LABELLED_RECEIPTS,
    ingest.stream_redemption_matching: ingest_sql.REDEMPTION_PAIRS,
    counters.stream_web_user_features: counters_sql.WEB_USER_FEATURES,
    counters.stream_coupon_month_popularity: counters_sql.COUPON_MONTH_POPULARITY,
    counters.stream_sliding_merchant_history: counters_sql.SLIDING_MERCHANT_HISTORY,
    counters.stream_sliding_merchant_reach: counters_sql.SLIDING_MERCHANT_REACH,
    counters.stream_first_last_receipts: counters_sql.FIRST_LAST_RECEIPTS,
}


@pytest.fixture(
    scope="module", params=["sample_campaign", "odd_campaign", "empty_campaign"]
)
def runs(request, spark):
    """Yield a campaign and a future per selected job. Jobs run concurrently because they mostly wait on small tables."""
    campaign = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "odd_campaign":
            patch.setattr(skew, "MIN_SHARD_ROWS", 5)
        pool = ThreadPoolExecutor(6)
        yield campaign, {
            job: pool.submit(lambda job_fn: job_fn(spark, campaign).toArrow(), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    campaign, futures = runs
    assert_matches_sql(futures[job].result(), SQL_BY_JOB[job], campaign)
