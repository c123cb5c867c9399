"""User-merchant, user-coupon and user-discount interaction features aggregated over the history slice."""

from vouchercast.features.conditions import (
    KNOWN_RATE,
    NEAR,
    NEGATIVE,
    PLAIN_PURCHASE,
    POSITIVE,
    PURCHASE,
    RECEIPT,
    REDEEMED,
    TIMELY,
    UNREDEEMED,
    rate_between,
)
from vouchercast.features.definition import (
    COUPON,
    MERCHANT,
    RATE,
    USER,
    Features,
    Scope,
    ratio,
)
from vouchercast.features.offer import merchant
from vouchercast.features.user import user
from vouchercast.operators.slices import HISTORY

user_merchant = Scope(HISTORY, USER + MERCHANT)
user_coupon = Scope(HISTORY, USER + COUPON)
user_rate = Scope(HISTORY, USER + RATE)


def _build_redemption_features(prefix: str, scope: Scope) -> Features:
    return {
        f"{prefix}_receipts": scope.count(RECEIPT),
        f"{prefix}_redeemed": scope.count(REDEEMED),
        f"{prefix}_unredeemed": scope.count(UNREDEEMED),
        f"{prefix}_redeem_rate": scope.share(REDEEMED, RECEIPT),
        f"{prefix}_unredeemed_rate": scope.share(UNREDEEMED, RECEIPT),
    }


USER_MERCHANT_HISTORY = _build_redemption_features("um", user_merchant)
USER_COUPON_HISTORY = _build_redemption_features("uc", user_coupon)

USER_DISCOUNT_HISTORY = {
    "ud_receipts": user_rate.count(RECEIPT & KNOWN_RATE),
    "ud_positive": user_rate.count(POSITIVE & KNOWN_RATE),
    "ud_negative": user_rate.count(NEGATIVE & KNOWN_RATE),
    "ud_positive_rate": user_rate.share(POSITIVE & KNOWN_RATE, RECEIPT & KNOWN_RATE),
}

# User-merchant counts as a fraction of the user's and the merchant's totals.
AFFINITY_SHARES = {
    "x_user_unredeemed_share": ratio(
        user_merchant.count(UNREDEEMED), user.count(UNREDEEMED)
    ),
    "x_user_redeemed_share": ratio(user_merchant.count(REDEEMED), user.count(REDEEMED)),
    "x_merchant_redeemed_share": ratio(
        user_merchant.count(REDEEMED), merchant.count(REDEEMED)
    ),
}

USER_MERCHANT_AFFINITY = {
    "um_redeemed": user_merchant.count(REDEEMED),
    "um_unredeemed": user_merchant.count(UNREDEEMED),
    "u_redeemed": user.count(REDEEMED),
    "u_unredeemed": user.count(UNREDEEMED),
    "m_redeemed": merchant.count(REDEEMED),
    "m_unredeemed": merchant.count(UNREDEEMED),
    **AFFINITY_SHARES,
    "x_merchant_unredeemed_share": ratio(
        user_merchant.count(UNREDEEMED), merchant.count(UNREDEEMED)
    ),
    "x_any_unredeemed": user_merchant.count(UNREDEEMED).transform("int({} > 0)"),
}

_REDEMPTION_CONDITIONS = {
    "near": REDEEMED & NEAR,
    "light": REDEEMED & rate_between(0.9, 1),
    "medium": REDEEMED & rate_between(0.8, 0.9),
    "timely": TIMELY,
}

USER_MERCHANT_REDEMPTION_PROFILE = {
    "um_mean_distance": user_merchant.mean("distance", REDEEMED),
    "um_mean_discount": user_merchant.mean("discount_rate", REDEEMED & KNOWN_RATE),
    "um_max_discount": user_merchant.max("discount_rate", REDEEMED & KNOWN_RATE),
    "um_min_discount": user_merchant.min("discount_rate", REDEEMED & KNOWN_RATE),
    **{
        f"um_{name}": user_merchant.count(condition)
        for name, condition in _REDEMPTION_CONDITIONS.items()
    },
    **{
        f"um_{name}_share": user_merchant.share(condition, REDEEMED)
        for name, condition in _REDEMPTION_CONDITIONS.items()
    },
}

PLAIN_PURCHASE_COUNTS = {
    "m_purchases": merchant.count(PURCHASE),
    "um_plain_purchases": user_merchant.count(PLAIN_PURCHASE),
    "uc_plain_purchases": user_coupon.count(PLAIN_PURCHASE),
}
