"""User-level features aggregated over the history slice."""

from vouchercast.features.conditions import (
    HIGH_MIN_SPEND,
    KNOWN_DISTANCE,
    KNOWN_RATE,
    NEAR,
    PERIODS,
    PURCHASE,
    RECEIPT,
    REDEEMED,
    REDEEMED_IN_ORDER,
    THRESHOLD,
    TIMELY,
    UNREDEEMED,
    UNTIMELY,
    WITH_COUPON,
    distance_between,
    rate_below,
    rate_at_least,
)
from vouchercast.features.definition import USER, Condition, Features, Scope, ratio
from vouchercast.operators.slices import HISTORY

user = Scope(HISTORY, USER)

_merchants = user.distinct("merchant_id", RECEIPT)
_coupons = user.distinct("coupon_id", RECEIPT)
_timely_merchants = user.distinct("merchant_id", TIMELY)
_untimely_merchants = user.distinct("merchant_id", UNTIMELY)
_timely_coupons = user.distinct("coupon_id", TIMELY & KNOWN_RATE)
_mean_gap = user.mean("gap", REDEEMED_IN_ORDER)

# Unless a condition requires a known distance or rate, the sentinel -1 is intentionally included:
# it signals to the model that the value tends to be missing for this user.
USER_HISTORY = {
    "u_receipts": user.count(RECEIPT),
    "u_max_distance": user.max("distance", RECEIPT),
    "u_min_distance": user.min("distance", RECEIPT),
    "u_mean_distance": user.mean("distance", RECEIPT),
    "u_redeemed": user.count(REDEEMED),
    "u_unredeemed": user.count(UNREDEEMED),
    "u_redeem_rate": user.share(REDEEMED, RECEIPT),
    "u_merchants": _merchants,
    "u_timely_merchants": _timely_merchants,
    "u_timely_merchant_share": ratio(
        _timely_merchants, _timely_merchants + _untimely_merchants
    ),
    "u_redeemed_per_timely_merchant": ratio(user.count(REDEEMED), _timely_merchants),
    "u_timely_coupons": _timely_coupons,
    "u_timely_coupon_share": ratio(_timely_coupons, _coupons),
    "u_timely_median_discount": user.median("discount_rate", TIMELY & KNOWN_RATE),
    "u_timely_max_discount": user.max("discount_rate", TIMELY & KNOWN_RATE),
    "u_timely_min_discount": user.min("discount_rate", TIMELY & KNOWN_RATE),
    "u_timely_max_distance": user.max("distance", TIMELY & KNOWN_DISTANCE),
    "u_timely_mean_distance": user.mean("distance", TIMELY & KNOWN_DISTANCE),
    "u_timely_min_distance": user.min("distance", TIMELY & KNOWN_DISTANCE),
    "u_mean_gap": _mean_gap,
    "u_min_gap": user.min("gap", REDEEMED_IN_ORDER),
}


def _build_response_features(name: str, condition: Condition) -> Features:
    """Build the user's receipt count, redemption count and redemption rate for coupons matching ``condition``."""
    return {
        f"u_{name}_receipts": user.count(RECEIPT & condition),
        f"u_{name}_redeemed": user.count(REDEEMED & condition),
        f"u_{name}_rate": user.share(REDEEMED & condition, RECEIPT & condition),
    }


def _build_period_features(name: str, period: Condition) -> Features:
    return {
        **_build_response_features(name, period),
        f"u_{name}_share": user.share(REDEEMED & period, REDEEMED),
    }


USER_DISCOUNT_PROFILE = {
    "u_redeemed_mean_discount": user.mean("discount_rate", REDEEMED),
    "u_redeemed_max_discount": user.max("discount_rate", REDEEMED & KNOWN_RATE),
    "u_redeemed_min_discount": user.min("discount_rate", REDEEMED & KNOWN_RATE),
    "u_redeemed_median_discount": user.median("discount_rate", REDEEMED & KNOWN_RATE),
    **_build_response_features("light", rate_at_least(0.9)),
    **_build_response_features("medium", rate_at_least(0.8) & rate_below(0.9)),
}

USER_DISTANCE_PROFILE = {
    "u_redeemed_mean_distance": user.mean("distance", REDEEMED),
    "u_redeemed_max_distance": user.max("distance", REDEEMED & KNOWN_DISTANCE),
    "u_redeemed_min_distance": user.min("distance", REDEEMED & KNOWN_DISTANCE),
    "u_near_redeemed": user.count(REDEEMED & NEAR),
    "u_far_redeemed": user.count(REDEEMED & distance_between(6, 10)),
}

USER_THRESHOLD_PROFILE = {
    **_build_response_features("threshold", THRESHOLD),
    "u_threshold_receipt_share": user.share(RECEIPT & THRESHOLD, RECEIPT),
    "u_threshold_redeemed_share": user.share(REDEEMED & THRESHOLD, REDEEMED),
    **_build_response_features("big", HIGH_MIN_SPEND),
    "u_big_redeemed_share": user.share(REDEEMED & HIGH_MIN_SPEND, REDEEMED),
}

USER_REDEMPTION_BREADTH = {
    "u_redeemed_merchants": user.distinct("merchant_id", REDEEMED),
    "u_redeemed_coupons": user.distinct("coupon_id", REDEEMED),
    "u_redeemed_merchant_share": ratio(
        user.distinct("merchant_id", REDEEMED), _merchants
    ),
    "u_redeemed_coupon_share": ratio(user.distinct("coupon_id", REDEEMED), _coupons),
    "u_redeemed_per_merchant": ratio(user.count(REDEEMED), _merchants),
    "u_redeem_odds": user.share(REDEEMED, UNREDEEMED),
    "u_timely_merchants_per_redeemed": ratio(_timely_merchants, user.count(REDEEMED)),
    "u_timely_merchant_odds": ratio(_timely_merchants, _untimely_merchants),
    "u_scaled_gap": _mean_gap.transform("({} / 30)"),
}

USER_CALENDAR_PROFILE = {
    name: feature
    for period in PERIODS.items()
    for name, feature in _build_period_features(*period).items()
}

_COUPON_OR_UNDATED = PURCHASE & Condition(
    "coupon_or_undated", f"{WITH_COUPON.sql} OR date_received IS NULL"
)

USER_PURCHASE_MIX = {
    "u_purchases": user.count(PURCHASE),
    "u_coupon_purchases": user.count(REDEEMED),
    "u_coupon_or_undated_purchases": user.count(_COUPON_OR_UNDATED),
    "u_coupon_purchase_share": user.share(REDEEMED, PURCHASE),
    "u_coupon_or_undated_share": user.share(_COUPON_OR_UNDATED, PURCHASE),
}
