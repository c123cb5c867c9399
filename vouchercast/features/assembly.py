"""Compute feature measures and join them to the label rows.

Grains that include the user have nearly as many keys as there are rows, so aggregating and joining
each one would shuffle the log many times. Instead, the rows are partitioned by user once and these
grains are computed with window functions. Hot users, with too many rows for one task, fall back to
aggregations and joins. Input that is already bucketed by user skips the initial shuffle.

The remaining grains are offer-level. Map-side aggregation reduces them to small tables, which are
joined to each other and then to the rows in a single join. If the rows are deduplicated afterwards,
that join's shuffle also co-locates the duplicates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from vouchercast.concurrency import run_concurrently
from vouchercast.features.conditions import with_condition_columns
from vouchercast.features.definition import USER, WEB, Features, to_select_exprs
from vouchercast.operators.measures import (
    COUNT_DISTINCT,
    MEDIAN,
    Measure,
    aggregate,
    with_window_measures,
)
from vouchercast.operators.skew import (
    HotKeys,
    Keys,
    Lookup,
    join_lookups,
    find_hot_keys,
)
from vouchercast.operators.slices import is_label_row
from vouchercast.sources.buckets import BucketedRows
from vouchercast.sources.storage import stage

# Rows are wide once all measures are attached, so distribute them across cores in batches of roughly this size range.
MIN_LOT_ROWS = 2**13
MAX_BATCH_ROWS = 2**17
BATCH_COLUMN = "lot"

_LABEL_ROW_COUNT = Measure("label_rows", "count", "*", "in_label")


@dataclass(frozen=True)
class Grain:
    """Measures that share the same grouping keys, and the origins of the rows they aggregate."""

    keys: Keys
    origins: tuple[str, ...]
    measures: tuple[Measure, ...]

    @property
    def name(self) -> str:
        """The grain's table name, such as ``history_user_merchant``."""
        return "_".join(
            part.removesuffix("_id") for part in (*self.origins, *self.keys)
        )

    def table(
        self,
        facts: DataFrame,
        web: DataFrame | None = None,
        label_keys_only: bool = False,
    ) -> DataFrame:
        """Aggregate to one row of measures per key. ``label_keys_only`` returns exactly the keys of the label rows."""
        if WEB in self.origins:
            if web is None:
                raise ValueError("The web features need the normalized web log")
            return aggregate(web, self.keys, self.measures)
        origin_filter = " OR ".join(f"in_{origin}" for origin in self.origins)
        if not label_keys_only:
            return aggregate(facts.filter(origin_filter), self.keys, self.measures)
        aggregated_df = aggregate(
            facts.filter(f"{origin_filter} OR in_label"),
            self.keys,
            (*self.measures, _LABEL_ROW_COUNT),
        )
        return aggregated_df.filter(f"{_LABEL_ROW_COUNT.name} > 0").drop(
            _LABEL_ROW_COUNT.name
        )


def build_grains(features: Features, extra_keys: Keys = ()) -> list[Grain]:
    """Group the measures required by ``features`` by their keys. History and label slices share grains.

    ``extra_keys`` are added to the keys of every grain except those of the web log. If they identify
    the split, any number of splits can be processed in the same few stages.
    """
    measures_by_grain = defaultdict(dict)
    for feature in features.values():
        for scope, measure in feature.needs:
            keys = (
                scope.keys
                if scope.origin == WEB
                else (scope.keys[0], *extra_keys, *scope.keys[1:])
            )
            measures_by_grain[keys, scope.origin == WEB][measure] = scope.origin
    return [
        Grain(keys, tuple(sorted({*measure_origins.values()})), tuple(measure_origins))
        for (keys, _), measure_origins in measures_by_grain.items()
    ]


def compute_label_measures(
    slices: DataFrame | BucketedRows,
    columns: Sequence[str],
    grains: Sequence[Grain],
    web: DataFrame | BucketedRows | None = None,
    lot_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` of the label rows with the measures of all grains. Duplicate rows may be dropped.

    ``slices`` is scanned several times and should be materialized. If it is bucketed, ``web`` must use the same bucketing.

    ``lot_by`` is a subset of ``columns`` and requires an offer-level grain. Rows with equal ``lot_by`` values get the same
    ``BATCH_COLUMN``. The result is partitioned by that column, so any grouping that includes it needs no further shuffle.
    """
    user_grains = [
        grain
        for grain in grains
        if _is_keyed_by_user(grain.keys) and WEB not in grain.origins
    ]
    web_grains = [grain for grain in grains if WEB in grain.origins]
    offer_grains = [grain for grain in grains if not _is_keyed_by_user(grain.keys)]
    facts = with_condition_columns(
        slices.rows if isinstance(slices, BucketedRows) else slices
    )
    label_df = facts.filter("in_label")
    key_sets = _get_offer_key_sets([grain.keys for grain in offer_grains])
    batch_keys = tuple(key for key in lot_by if key in key_sets[-1]) or tuple(lot_by)
    (user_slices, web_tables), hot_offer_keys = run_concurrently(
        facts.sparkSession,
        lambda: _partition_by_user(slices, web, web_grains),
        lambda: find_hot_keys(
            label_df, [*key_sets, batch_keys] if lot_by else key_sets, screen=True
        ),
    )
    measures_df = _compute_measures_with_windows(
        user_slices.ordinary,
        columns,
        user_grains,
        [table.ordinary for table in web_tables],
    )
    if user_slices.hot is not None:
        hot_measures_df = _compute_measures_with_joins(
            with_condition_columns(user_slices.hot),
            columns,
            user_grains,
            [table.hot for table in web_tables],
        )
        measures_df = measures_df.unionByName(hot_measures_df)
    offer_lookups = [
        Lookup(grain.table(facts, label_keys_only=True), grain.keys)
        for grain in offer_grains
    ]
    if lot_by:
        return _join_in_batches(
            measures_df, label_df, offer_lookups, hot_offer_keys, batch_keys, lot_by
        )
    return join_lookups(
        measures_df,
        _merge_lookups(offer_lookups, label_df, hot_offer_keys),
        hot_offer_keys,
        spread_by=columns,
    )


def _join_in_batches(
    df: DataFrame,
    label_df: DataFrame,
    lookups: Sequence[Lookup],
    hot_keys: Mapping[Keys, HotKeys],
    batch_keys: Keys,
    lot_by: Sequence[str],
) -> DataFrame:
    """Batch rows by ``batch_keys``, salting hot keys, and replicate each offer to its rows' batches for the join."""
    row_count = label_df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        1,
        min(num_cores, row_count // MIN_LOT_ROWS),
        math.ceil(row_count / MAX_BATCH_ROWS),
    )
    batch_id = pmod(
        F.hash(*batch_keys, hot_keys[batch_keys].one_shard(lot_by)), lit(num_batches)
    ).alias(BATCH_COLUMN)
    keys = _get_offer_key_sets([lookup.keys for lookup in lookups])[-1]
    offers_df = join_lookups(
        label_df.select(*keys, batch_id).distinct(), lookups, hot_keys
    ).repartitionById(num_batches, BATCH_COLUMN)
    return (
        df.select("*", batch_id)
        .repartitionById(num_batches, BATCH_COLUMN)
        .join(offers_df, [*keys, BATCH_COLUMN], "left")
    )


def _partition_by_user(
    slices: DataFrame | BucketedRows,
    web: DataFrame | BucketedRows | None,
    web_grains: Sequence[Grain],
) -> tuple[BucketedRows, list[BucketedRows]]:
    """Return the slices partitioned by user and the web grain tables, with hot users separated out in both."""
    if isinstance(slices, BucketedRows):
        return slices, [
            web.transform(partial(grain.table, slices.rows)) for grain in web_grains
        ]
    web_tables = [grain.table(slices, web) for grain in web_grains]
    hot_users = find_hot_keys(slices, [USER], screen=True)[USER]
    if not hot_users:
        return BucketedRows(slices.repartition(*USER), None), [
            BucketedRows(table, None) for table in web_tables
        ]
    # Stage so that the web log is aggregated once for both paths and hot rows are filtered once for all grains.
    is_hot = hot_users.holds()
    user_slices = BucketedRows(
        slices.filter(~is_hot).repartition(*USER), stage(slices.filter(is_hot))
    )
    # Force a sort-merge join: per-user tables compress to small files, which Spark would expand on the driver to broadcast.
    return user_slices, [
        BucketedRows(table.hint("merge"), table.filter(is_hot))
        for table in map(stage, web_tables)
    ]


def _compute_measures_with_windows(
    slices: DataFrame,
    columns: Sequence[str],
    grains: Sequence[Grain],
    user_tables: Sequence[DataFrame],
) -> DataFrame:
    facts = with_window_measures(
        with_condition_columns(slices), {grain.keys: grain.measures for grain in grains}
    )
    label_df = facts.filter("in_label").selectExpr(
        *columns, *(m.name for grain in grains for m in grain.measures)
    )
    return join_lookups(label_df, [Lookup(table, USER) for table in user_tables], {})


def _compute_measures_with_joins(
    facts: DataFrame,
    columns: Sequence[str],
    grains: Sequence[Grain],
    user_tables: Sequence[DataFrame],
) -> DataFrame:
    label_df = facts.filter("in_label").select(*columns)
    lookups = [
        Lookup(grain.table(facts, label_keys_only=True), grain.keys) for grain in grains
    ]
    lookups += [Lookup(table, USER) for table in user_tables]
    return join_lookups(
        label_df.distinct(),
        lookups,
        find_hot_keys(label_df, [lookup.keys for lookup in lookups]),
    )


def join_stored_measures(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join the measures from stored grain tables to ``df``, which should be cached.

    A left join cannot broadcast its left side, so it would shuffle the large user tables even for a small
    ``df``. Those tables are first semi-joined to the keys in ``df``, which Spark can broadcast if they are few.
    """

    def prefilter_lookup(lookup: Lookup) -> Lookup:
        keys_df = df.select(*lookup.keys).distinct()
        return Lookup(
            lookup.table.join(keys_df, list(lookup.keys), "left_semi"), lookup.keys
        )

    user_lookups = [
        prefilter_lookup(lookup) for lookup in lookups if _is_keyed_by_user(lookup.keys)
    ]
    offer_lookups = [lookup for lookup in lookups if not _is_keyed_by_user(lookup.keys)]
    key_sets = [
        *(lookup.keys for lookup in user_lookups),
        *_get_offer_key_sets([lookup.keys for lookup in offer_lookups]),
    ]
    hot_keys = find_hot_keys(df, key_sets)
    return join_lookups(
        df, [*user_lookups, *_merge_lookups(offer_lookups, df, hot_keys)], hot_keys
    )


def _is_keyed_by_user(keys: Keys) -> bool:
    return keys[: len(USER)] == USER


def _get_offer_key_sets(key_sets: Sequence[Keys]) -> list[Keys]:
    """Return ``key_sets`` followed by their union, the composite key that identifies an offer."""
    return (
        [*key_sets, tuple(dict.fromkeys(key for keys in key_sets for key in keys))]
        if key_sets
        else []
    )


def _merge_lookups(
    lookups: Sequence[Lookup], df: DataFrame, hot_keys: Mapping[Keys, HotKeys]
) -> list[Lookup]:
    """Join several lookups to the distinct offers in ``df``, so that ``df`` needs only one join."""
    if len(lookups) < 2:
        return list(lookups)
    keys = _get_offer_key_sets([lookup.keys for lookup in lookups])[-1]
    return [Lookup(join_lookups(df.select(*keys).distinct(), lookups, hot_keys), keys)]


def _is_cheaper_with_windows(grain: Grain) -> bool:
    """Prefer windows for user grains with several distinct counts: each adds two shuffles of barely reduced data."""
    return (
        _is_keyed_by_user(grain.keys)
        and len({m.value for m in grain.measures if m.function == COUNT_DISTINCT}) > 1
    )


def build_feature_table(
    slices: DataFrame, keys: Keys, features: Features, web: DataFrame | None = None
) -> DataFrame:
    """Return one row of ``features`` per distinct ``keys`` value in the label rows of a single split."""
    grains = build_grains(features)
    if [grain.keys for grain in grains] != [keys] or _is_cheaper_with_windows(
        grains[0]
    ):
        measures_df = compute_label_measures(
            stage(slices), keys, grains, web
        ).distinct()
    elif WEB in grains[0].origins:
        label_keys_df = slices.filter(is_label_row()).select(*keys).distinct()
        measures_df = label_keys_df.join(
            grains[0].table(slices, web), list(keys), "left"
        )
    else:
        # Each median needs a separate pass, so stage the slices to avoid re-parsing the log.
        has_median = any(measure.function == MEDIAN for measure in grains[0].measures)
        measures_df = grains[0].table(
            with_condition_columns(stage(slices) if has_median else slices),
            label_keys_only=True,
        )
    return measures_df.selectExpr(*keys, *to_select_exprs(features))
