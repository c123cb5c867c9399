"""Features aggregated over the coupon receipts in the label window.

These features do not use outcomes, but they do look ahead to later receipts. They are available
only after the window closes, not when a coupon is issued.
"""

from vouchercast.features.conditions import (
    KNOWN_DISTANCE,
    KNOWN_RATE,
    NEAR,
    NO_THRESHOLD,
    PERIODS,
    RECEIPT,
    THRESHOLD,
    distance_between,
    rate_between,
    rate_at_least,
)
from vouchercast.features.definition import (
    COUPON,
    DAY,
    MERCHANT,
    RATE,
    USER,
    Features,
    Scope,
    ratio,
)
from vouchercast.operators.slices import LABEL

user = Scope(LABEL, USER)
merchant = Scope(LABEL, MERCHANT)
coupon = Scope(LABEL, COUPON)
rate = Scope(LABEL, RATE)
user_merchant = Scope(LABEL, USER + MERCHANT)
user_coupon = Scope(LABEL, USER + COUPON)
user_rate = Scope(LABEL, USER + RATE)


def _build_offer_mix_features(prefix: str, scope: Scope) -> Features:
    return {
        f"{prefix}_receipts": scope.count(RECEIPT),
        f"{prefix}_threshold": scope.count(RECEIPT & THRESHOLD),
        f"{prefix}_other": scope.count(RECEIPT & NO_THRESHOLD),
        f"{prefix}_threshold_share": scope.share(RECEIPT & THRESHOLD, RECEIPT),
        f"{prefix}_other_share": scope.share(RECEIPT & NO_THRESHOLD, RECEIPT),
    }


RECEIPT_MIX = {
    **_build_offer_mix_features("wu", user),
    "wuc_receipts": user_coupon.count(RECEIPT),
    **_build_offer_mix_features("wum", user_merchant),
    **_build_offer_mix_features("wm", merchant),
}

FIRST_LAST_FLAGS = {
    "first_at_merchant": user_merchant.on_first_day(RECEIPT),
    "last_at_merchant": user_merchant.on_last_day(RECEIPT),
    "first_of_coupon": user_coupon.on_first_day(RECEIPT),
    "last_of_coupon": user_coupon.on_last_day(RECEIPT),
    "first_of_user": user.on_first_day(RECEIPT),
    "last_of_user": user.on_last_day(RECEIPT),
}

OFFER_POPULARITY = {
    "wc_receipts": coupon.count(RECEIPT),
    "wc_users": coupon.distinct("user_id", RECEIPT),
    "wc_merchants": coupon.distinct("merchant_id", RECEIPT),
    "wd_receipts": rate.count(RECEIPT & KNOWN_RATE),
    "wd_coupons": rate.distinct("coupon_id", RECEIPT & KNOWN_RATE),
    "wd_merchants": rate.distinct("merchant_id", RECEIPT & KNOWN_RATE),
    "wuc_dated_receipts": user_coupon.count(RECEIPT),
    "wud_receipts": user_rate.count(RECEIPT),
    "wud_coupons": user_rate.distinct("coupon_id", RECEIPT),
    "wud_merchants": user_rate.distinct("merchant_id", RECEIPT),
}

WINDOW_USER_PROFILE = {
    "wu_receipts": user.count(RECEIPT),
    "wu_merchants": user.distinct("merchant_id", RECEIPT),
    "wu_near": user.count(RECEIPT & NEAR),
    "wu_near_share": user.share(RECEIPT & NEAR, RECEIPT),
    "wu_mean_distance": user.mean("distance", RECEIPT & KNOWN_DISTANCE),
    "wu_max_distance": user.max("distance", RECEIPT & KNOWN_DISTANCE),
    "wu_min_distance": user.min("distance", RECEIPT & KNOWN_DISTANCE),
    "wu_mean_discount": user.mean("discount_rate", RECEIPT),
    "wu_min_discount": user.min("discount_rate", RECEIPT),
    "wu_max_discount": user.max("discount_rate", RECEIPT),
    "wu_mild": user.count(RECEIPT & rate_between(0.8, 1)),
    "wu_sunday": user.count(RECEIPT & PERIODS["sunday"]),
    "wu_sunday_share": user.share(RECEIPT & PERIODS["sunday"], RECEIPT),
    "wu_early": user.count(RECEIPT & PERIODS["early"]),
    "wu_mid": user.count(RECEIPT & PERIODS["mid"]),
    "wu_late": user.count(RECEIPT & PERIODS["late"]),
}

WINDOW_USER_MERCHANT_PROFILE = {
    "wum_mean_distance": user_merchant.mean("distance", RECEIPT & KNOWN_DISTANCE),
    "wum_max_distance": user_merchant.max("distance", RECEIPT & KNOWN_DISTANCE),
    "wum_min_distance": user_merchant.min("distance", RECEIPT & KNOWN_DISTANCE),
    "wum_close": user_merchant.count(RECEIPT & distance_between(0, 3)),
    "wum_mean_discount": user_merchant.mean("discount_rate", RECEIPT & KNOWN_RATE),
    "wum_max_discount": user_merchant.max("discount_rate", RECEIPT & KNOWN_RATE),
    "wum_min_discount": user_merchant.min("discount_rate", RECEIPT & KNOWN_RATE),
}

SAME_DAY_COUNTS = {
    "wu_day_receipts": Scope(LABEL, USER + DAY).count(RECEIPT),
    "wuc_day_receipts": Scope(LABEL, USER + COUPON + DAY).count(RECEIPT),
    "wuc_share": ratio(user_coupon.count(RECEIPT), user.count(RECEIPT)),
    "wmc_receipts": Scope(LABEL, MERCHANT + COUPON).count(RECEIPT),
}

WINDOW_MERCHANT_PROFILE = {
    "wm_users": merchant.distinct("user_id", RECEIPT),
    "wm_coupons": merchant.distinct("coupon_id", RECEIPT),
    "wm_near": merchant.count(RECEIPT & NEAR),
    "wm_far": merchant.count(RECEIPT & distance_between(5, 10)),
    "wm_mean_distance": merchant.mean("distance", RECEIPT & KNOWN_DISTANCE),
    "wm_median_distance": merchant.median("distance", RECEIPT & KNOWN_DISTANCE),
    "wm_max_distance": merchant.max("distance", RECEIPT & KNOWN_DISTANCE),
    "wm_min_distance": merchant.min("distance", RECEIPT & KNOWN_DISTANCE),
    "wm_mean_discount": merchant.mean("discount_rate", RECEIPT & KNOWN_RATE),
    "wm_median_discount": merchant.median("discount_rate", RECEIPT & KNOWN_RATE),
    "wm_max_discount": merchant.max("discount_rate", RECEIPT & KNOWN_RATE),
    "wm_min_discount": merchant.min("discount_rate", RECEIPT & KNOWN_RATE),
    "wm_mild": merchant.count(RECEIPT & rate_at_least(0.8)),
    **{
        f"wm_{name}": merchant.count(RECEIPT & period)
        for name, period in PERIODS.items()
    },
}

WINDOW_COUPON_DISTANCE = {
    "wc_max_distance": coupon.max("distance", RECEIPT & KNOWN_DISTANCE),
    "wc_mean_distance": coupon.mean("distance", RECEIPT & KNOWN_DISTANCE),
    "wc_min_distance": coupon.min("distance", RECEIPT & KNOWN_DISTANCE),
    "wc_median_distance": coupon.median("distance", RECEIPT & KNOWN_DISTANCE),
}
