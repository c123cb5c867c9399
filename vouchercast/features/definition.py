"""A small DSL for defining features.

A feature is a SQL expression over measures, such as a ratio of two counts. Each feature tracks the
measures it depends on, so any subset of features can be computed with one aggregation per grain, and
shared measures are computed only once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from vouchercast.operators.measures import COUNT_DISTINCT, MEDIAN, Measure
from vouchercast.operators.skew import Keys

# Origin of the features aggregated from the web log. All others use the history or label slice.
WEB = "web"

USER = ("user_id",)
MERCHANT = ("merchant_id",)
COUPON = ("coupon_id",)
RATE = ("discount_rate",)
DAY = ("date_received",)


@dataclass(frozen=True)
class Condition:
    """A named SQL predicate for filtering rows."""

    name: str
    sql: str

    def __and__(self, other: Condition) -> Condition:
        return Condition(f"{self.name}_{other.name}", f"({self.sql}) AND ({other.sql})")


@dataclass(frozen=True)
class Feature:
    """A non-null SQL expression and the (scope, measure) pairs it depends on."""

    sql: str
    needs: tuple[tuple[Scope, Measure], ...]

    def __add__(self, other: Feature) -> Feature:
        return Feature(f"({self.sql} + {other.sql})", self.needs + other.needs)

    def transform(self, template: str) -> Feature:
        """Substitute this feature's expression for the ``{}`` placeholder in a SQL template."""
        return Feature(template.format(self.sql), self.needs)


Features = Mapping[str, Feature]


def ratio(numerator: Feature, denominator: Feature) -> Feature:
    """Divide two features, yielding 0 if the denominator is 0."""
    return Feature(
        f"coalesce(try_divide({numerator.sql}, {denominator.sql}), 0)",
        numerator.needs + denominator.needs,
    )


def to_select_exprs(features: Features) -> list[str]:
    """Return the ``selectExpr`` arguments that compute the named features from measure columns."""
    return [f"{feature.sql} AS {name}" for name, feature in features.items()]


@dataclass(frozen=True)
class Scope:
    """The rows of one ``origin`` (a slice name or ``WEB``), grouped by ``keys``.

    Each method builds a feature that aggregates the rows matching a condition, or is 0 if none match.
    """

    origin: str
    keys: Keys

    def _measured(
        self,
        agg_function: str,
        column: str,
        condition: Condition,
        template: str = "coalesce({}, 0)",
    ) -> Feature:
        name_parts = (
            self.origin,
            *self.keys,
            condition.name,
            agg_function,
            *re.findall("[a-z_]+", column),
        )
        name = "_".join(part.removesuffix("_id") for part in name_parts)
        predicate = (
            condition.sql
            if self.origin == WEB
            else f"in_{self.origin} AND ({condition.sql})"
        )
        return Feature(
            template.format(name),
            ((self, Measure(name, agg_function, column, predicate)),),
        )

    def count(self, condition: Condition) -> Feature:
        """Count the rows matching ``condition``."""
        return self._measured("count", "*", condition)

    def share(self, numerator: Condition, denominator: Condition) -> Feature:
        """Divide the count of rows matching ``numerator`` by the count matching ``denominator``."""
        return ratio(self.count(numerator), self.count(denominator))

    def distinct(self, column: str, condition: Condition) -> Feature:
        """Compute the exact distinct count of ``column``."""
        return self._measured(COUNT_DISTINCT, column, condition)

    def min(self, column: str, condition: Condition) -> Feature:
        """Compute the minimum of ``column``."""
        return self._measured("min", column, condition)

    def max(self, column: str, condition: Condition) -> Feature:
        """Compute the maximum of ``column``."""
        return self._measured("max", column, condition)

    def mean(self, column: str, condition: Condition) -> Feature:
        """Compute the mean of ``column`` deterministically, regardless of row order.

        Datasets are deduplicated and shuffled by value, so a retried task must produce identical
        results. Integers already sum exactly; rates are cast to decimal so that they do too.
        """
        exact_expr = (
            f"CAST({column} AS DECIMAL(28, 18))" if (column,) == RATE else column
        )
        return self._measured("avg", exact_expr, condition, "coalesce(double({}), 0)")

    def median(self, column: str, condition: Condition) -> Feature:
        """Compute the exact median of ``column``, averaging the two middle values for an even count."""
        return self._measured(MEDIAN, column, condition)

    def on_first_day(self, condition: Condition) -> Feature:
        """Flag whether the current row has the earliest receipt date of the matching rows; ties all get 1."""
        return self._measured(
            "min", "date_received", condition, "int(date_received <=> {})"
        )

    def on_last_day(self, condition: Condition) -> Feature:
        """Flag whether the current row has the latest receipt date of the matching rows; ties all get 1."""
        return self._measured(
            "max", "date_received", condition, "int(date_received <=> {})"
        )
