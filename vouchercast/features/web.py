"""User-level online activity features aggregated over the entire web log."""

from vouchercast.features.definition import USER, WEB, Condition, Scope
from vouchercast.functions.parsing import MISSING

# Web log action codes: 0 = click, 1 = buy, 2 = receive a coupon.
ACTION = Condition("action", f"action_code <> {MISSING}")
CLICK = Condition("click", "action_code = 0")
BUY = Condition("buy", "action_code = 1")
RECEIVE = Condition("receive", "action_code = 2 OR date_received IS NOT NULL")
UNUSED = Condition("unused", "date_used IS NULL")
# Claiming a coupon (action code 2) counts as coupon usage, whether or not a purchase followed.
USED = Condition(
    "used", "action_code = 2 OR (date_received IS NOT NULL AND date_used IS NOT NULL)"
)

user = Scope(WEB, USER)

WEB_ACTIVITY = {
    "o_actions": user.count(ACTION),
    "o_clicks": user.count(CLICK),
    "o_click_rate": user.share(CLICK, ACTION),
    "o_buys": user.count(BUY),
    "o_buy_rate": user.share(BUY, ACTION),
    "o_receives": user.count(RECEIVE),
    "o_receive_rate": user.share(RECEIVE, ACTION),
    "o_unused": user.count(UNUSED),
    "o_used": user.count(USED),
    "o_use_rate": user.share(USED, RECEIVE),
}
