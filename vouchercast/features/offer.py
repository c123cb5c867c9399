"""Merchant, coupon and merchant-coupon features aggregated over the history slice."""

from vouchercast.features.conditions import (
    KNOWN_DISTANCE,
    NEAR,
    NEGATIVE,
    PERIODS,
    POSITIVE,
    RECEIPT,
    REDEEMED,
    SHORT_GAP,
    THRESHOLD,
    TIMELY,
    UNREDEEMED,
    WITH_COUPON,
    rate_between,
    rate_at_least,
)
from vouchercast.features.definition import COUPON, MERCHANT, Scope, ratio
from vouchercast.operators.slices import HISTORY

merchant = Scope(HISTORY, MERCHANT)
coupon = Scope(HISTORY, COUPON)
merchant_coupon = Scope(HISTORY, MERCHANT + COUPON)

_users = merchant.distinct("user_id", RECEIPT)
_redeemers = merchant.distinct("user_id", REDEEMED)
_coupons = merchant.distinct("coupon_id", WITH_COUPON)
_received_coupons = merchant.distinct("coupon_id", RECEIPT)
_redeemed_coupons = merchant.distinct("coupon_id", REDEEMED)
_timely_coupons = merchant.distinct("coupon_id", TIMELY)

MERCHANT_HISTORY = {
    "m_receipts": merchant.count(RECEIPT),
    "m_users": _users,
    "m_redeemed": merchant.count(REDEEMED),
    "m_redeem_rate": merchant.share(REDEEMED, RECEIPT),
    "m_unredeemed": merchant.count(UNREDEEMED),
    "m_coupons": _coupons,
    "m_redeemed_per_coupon": ratio(merchant.count(REDEEMED), _coupons),
    "m_redeemed_per_redeemer": ratio(merchant.count(REDEEMED), _redeemers),
    "m_timely_mean_gap": merchant.mean("gap", TIMELY),
    "m_timely_min_gap": merchant.min("gap", TIMELY),
    "m_timely_coupon_share": ratio(_timely_coupons, _coupons),
    "m_timely_coupons": _timely_coupons,
}

# The medium and light discount ranges overlap: both include a rate of 0.9.
MERCHANT_DISCOUNT_PROFILE = {
    "m_redeemed_mean_discount": merchant.mean(
        "discount_rate", REDEEMED & rate_at_least(0)
    ),
    "m_redeemed_max_discount": merchant.max(
        "discount_rate", REDEEMED & rate_at_least(0)
    ),
    "m_redeemed_min_discount": merchant.min(
        "discount_rate", REDEEMED & rate_at_least(0)
    ),
    "m_timely_mean_discount": merchant.mean("discount_rate", TIMELY & rate_at_least(0)),
    "m_timely_max_discount": merchant.max("discount_rate", TIMELY & rate_at_least(0)),
    "m_timely_min_discount": merchant.min("discount_rate", TIMELY & rate_at_least(0)),
    "m_medium": merchant.count(REDEEMED & rate_between(0.8, 0.9)),
    "m_light": merchant.count(REDEEMED & rate_between(0.9, 1)),
    "m_medium_share": merchant.share(REDEEMED & rate_between(0.8, 0.9), REDEEMED),
    "m_light_share": merchant.share(REDEEMED & rate_between(0.9, 1), REDEEMED),
}

MERCHANT_DISTANCE_PROFILE = {
    "m_redeemed_mean_distance": merchant.mean("distance", REDEEMED & KNOWN_DISTANCE),
    "m_redeemed_max_distance": merchant.max("distance", REDEEMED & KNOWN_DISTANCE),
    "m_redeemed_min_distance": merchant.min("distance", REDEEMED & KNOWN_DISTANCE),
    "m_near_redeemed": merchant.count(REDEEMED & NEAR),
    "m_timely_mean_distance": merchant.mean("distance", TIMELY & KNOWN_DISTANCE),
    "m_timely_max_distance": merchant.max("distance", TIMELY & KNOWN_DISTANCE),
    "m_timely_min_distance": merchant.min("distance", TIMELY & KNOWN_DISTANCE),
}

MERCHANT_REDEMPTION_BREADTH = {
    "m_redeemer_share": ratio(_redeemers, _users),
    "m_received_coupons": _received_coupons,
    "m_redeemed_coupons": _redeemed_coupons,
    "m_redeemed_coupon_share": ratio(_redeemed_coupons, _received_coupons),
    "m_redeemed_per_received_coupon": ratio(
        merchant.count(REDEEMED), _received_coupons
    ),
    "m_timely": merchant.count(TIMELY),
    "m_timely_share": merchant.share(TIMELY, REDEEMED),
    "m_threshold_coupons": merchant.distinct("coupon_id", WITH_COUPON & THRESHOLD),
}

MERCHANT_CALENDAR_PROFILE = {
    **{
        f"m_{name}_redeemed": merchant.count(REDEEMED & period)
        for name, period in PERIODS.items()
    },
    **{
        f"m_{name}_share": merchant.share(REDEEMED & period, REDEEMED)
        for name, period in PERIODS.items()
    },
}

# Rows without a coupon are grouped under the sentinel coupon_id -1, which has outcomes but no receipts.
COUPON_HISTORY = {
    "c_receipts": coupon.count(RECEIPT),
    "c_positive": coupon.count(POSITIVE),
    "c_negative": coupon.count(NEGATIVE),
    "c_odds": coupon.share(POSITIVE, NEGATIVE),
    "c_positive_rate": coupon.share(POSITIVE, RECEIPT),
    "c_negative_rate": coupon.share(NEGATIVE, RECEIPT),
    "c_mean_gap": coupon.mean("gap", SHORT_GAP),
    "c_median_min_spend": coupon.median("min_spend", RECEIPT & THRESHOLD),
}

MERCHANT_COUPON_HISTORY = {
    "mc_receipts": merchant_coupon.count(RECEIPT),
    "mc_positive": merchant_coupon.count(POSITIVE),
    "mc_positive_rate": merchant_coupon.share(POSITIVE, RECEIPT),
}
