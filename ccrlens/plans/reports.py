"""The five reports of the daily validation run.

* Movement (OTC and CDS): capital and EAD per day, counterparty and asset class,
  with changes since the previous business day.
* History (OTC and CDS): the same levels over a longer window, without changes.
* Transaction detail: every transaction snapshot row with its source system.

One pipeline serves both scopes. Each report is a lazy DataFrame built from the
scope's group rollup; nothing is cached here, the daily run decides what to
persist. Reproduced semantics worth knowing (all deliberate):

* The prior side matches on counterparty only, so k current and m prior asset
  classes give k x m rows (``match_asset_class=True`` adds the class key).
* The capital difference is a change in adjusted RWA, not in capital
  (``diff_in_capital=True`` multiplies it by the capital ratio).
* A new counterparty shows 0 movements; a departed one has no row.
* PD and LGD percentages are summed, not averaged.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccrlens.config import PLACEHOLDER_COUNTERPARTY, ReportWindow, Scope
from ccrlens.functions import measures as M
from ccrlens.operators import joins as J
from ccrlens.operators.filters import counterparty_not_in, scoped, since
from ccrlens.operators.rollups import FACTOR_MEASURES, GROUP_KEYS, counterparty_rollup, factors, from_day
from ccrlens.sources.workspace import ensure_checkpoint_dir

MOVEMENT_COLUMNS = (
    "business_date",
    "counterparty",
    "entity",
    "asset_class",
    "mark_to_market",
    "rwa",
    "cva_rwa",
    "capital",
    "capital_diff",
    "ead",
    "prev_ead",
    "ead_change_pct",
    "ead_class_contrib_pct",
    "collateral",
    "pd",
    "lgd",
)

HISTORY_COLUMNS = (
    "business_date",
    "counterparty",
    "entity",
    "asset_class",
    "mark_to_market",
    "rwa",
    "cva_rwa",
    "capital",
    "ead",
    "collateral",
    "pd",
    "lgd",
)

DETAIL_COLUMNS = (
    "business_date",
    "risk_type",
    "counterparty",
    "product",
    "instrument",
    "entity",
    "source_system",
    "market_value",
    "mark_to_market",
    "debit_mtm",
    "credit_mtm",
    "collateral",
    "collateral_type",
    "deal_id",
)


def dbl(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


@dataclass(frozen=True)
class ScopeData:
    """A scope's scoped rows, group rollup and daily factors over one exposure table."""

    scope: Scope
    rows: DataFrame
    groups: DataFrame
    day_factors: DataFrame

    @classmethod
    def build(cls, exposures: DataFrame, scope: Scope) -> "ScopeData":
        rows = scoped(exposures, scope)
        groups = counterparty_rollup(rows)
        return cls(scope, rows, groups, factors(groups, scope))

    def persisted(self) -> "ScopeData":
        """The same data with the group rollup kept in executor memory and disk.

        The rollup is far smaller than the raw rows and feeds every branch of
        the movement and history reports, so the daily run scans the source once
        per scope. Lost blocks are recomputed from lineage.
        """
        groups = self.groups.persist()
        return ScopeData(self.scope, self.rows, groups, factors(groups, self.scope))

    def checkpointed(self, *measures: str) -> "ScopeData":
        """The same data with the group rollup, or only the given measures of it, computed once and stored.

        A report that reads the rollup in several branches (current groups,
        prior groups, class totals, two sets of factors) would otherwise scan
        and aggregate the raw rows once per branch, because each branch prunes
        other columns and no exchange can be shared. The rollup is far smaller
        than the rows; it is written to the shared checkpoint folder, which also
        cuts the lineage, so a lost executor never rescans the raw rows.
        """
        ensure_checkpoint_dir(self.groups.sparkSession)
        groups = self.groups.select(*GROUP_KEYS, *measures) if measures else self.groups
        groups = groups.checkpoint(eager=True)
        has_factors = set(FACTOR_MEASURES) <= set(groups.columns)
        return ScopeData(self.scope, self.rows, groups, factors(groups, self.scope) if has_factors else self.day_factors)


def movement_joins(
    data: ScopeData,
    window: ReportWindow,
    match_asset_class: bool = False,
    class_totals: bool = True,
    prior_factors: bool = True,
) -> DataFrame:
    """Current groups with their same-day factor and the chosen prior-day matches.

    Each current group (business_date on or after the window start) gets one
    row per combination of a prior group of the same counterparty, a prior
    class total of its class and a prior day's factor; an empty list
    contributes one row of nulls. The prior lists are independent, so a Monday
    fed by a Friday and a Sunday pairs every prior group with both factors.
    """
    current = J.with_factor(from_day(data.groups, window.start), data.day_factors)
    rows = J.with_prior_counterparty(current, J.prior_counterparty_side(data.groups, window.prior_start), match_asset_class)
    if class_totals:
        rows = J.with_prior_class_total(rows, J.prior_class_side(data.groups, window.prior_start))
    if prior_factors:
        rows = J.with_prior_factor(rows, J.prior_factor_side(data.day_factors, window.prior_start))
    return rows


def movement_joins_per_run(data: ScopeData, windows: Collection[ReportWindow]) -> DataFrame:
    """The rows of ``movement_joins`` for each window, tagged ``window_name``, from one set of joins.

    The joins carry each group once, with its priors as lists, whatever the number
    of windows and prior matches; rows multiply only after the last shuffle. A union
    of one join per window would run alike partitions of all windows in one task,
    which then holds the sorts of every window at once.
    """
    prior_start = min(w.prior_start for w in windows)
    current = J.with_factor(from_day(data.groups, min(w.start for w in windows)), data.day_factors)
    groups = J.as_lists(J.prior_counterparty_side(data.groups, prior_start), "prior_date", "business_date", "counterparty")
    totals = J.as_lists(J.prior_class_side(data.groups, prior_start), "class_prior_date", "business_date", "asset_class")
    day_factors = J.as_lists(J.prior_factor_side(data.day_factors, prior_start), "factor_prior_date", "business_date")
    rows = J.with_prior_factor(J.with_prior_class_total(J.with_prior_counterparty(current, groups), totals), day_factors)
    return J.per_run(rows, windows, "class_prior_date", "factor_prior_date", "prior_date")


def movement_rows(
    data: ScopeData,
    window: ReportWindow,
    match_asset_class: bool = False,
    diff_in_capital: bool = False,
) -> DataFrame:
    """Joined movement rows with every measure, before the final projection."""
    return with_measures(movement_joins(data, window, match_asset_class), data.scope, diff_in_capital)


def with_measures(rows: DataFrame, scope: Scope, diff_in_capital: bool = False) -> DataFrame:
    """Joined movement rows plus capital, adjusted RWA and the changes since the prior day."""
    adj = M.adjusted_rwa("rwa", "cva_rwa", "div_factor")
    prev_adj = M.adjusted_rwa("prev_rwa", "prev_cva_rwa", "prev_div_factor")
    diff = M.guarded_change(adj, prev_adj)
    if diff_in_capital:
        diff = F.when(diff == 0, diff).otherwise(diff * F.lit(scope.capital_ratio))
    return rows.select(
        "*",
        adj.alias("adjusted_rwa"),
        prev_adj.alias("prev_adjusted_rwa"),
        M.capital(adj, scope).alias("capital"),
        diff.alias("capital_diff"),
        M.ead_change_pct(F.col("ead"), F.col("prev_ead")).alias("ead_change_pct"),
        M.ead_class_contrib_pct(F.col("ead"), F.col("prev_ead"), F.col("prev_class_ead")).alias(
            "ead_class_contrib_pct"
        ),
    )


def capital_movement(
    data: ScopeData,
    window: ReportWindow,
    match_asset_class: bool = False,
    diff_in_capital: bool = False,
) -> DataFrame:
    """Movement report: one row per current group and combination of prior matches."""
    return report_columns(movement_rows(data, window, match_asset_class, diff_in_capital))


def capital_movement_per_run(data: ScopeData, windows: Collection[ReportWindow]) -> DataFrame:
    """The movement reports of several windows as one bag, each row tagged ``window_name``."""
    return report_columns(with_measures(movement_joins_per_run(data, windows), data.scope), "window_name")


def report_columns(rows: DataFrame, *tags: str) -> DataFrame:
    """The report's columns of measured movement rows, after any tags."""
    return rows.select(
        *tags,
        "business_date",
        "counterparty",
        "entity",
        "asset_class",
        dbl("mark_to_market"),
        dbl("rwa"),
        dbl("cva_rwa"),
        "capital",
        "capital_diff",
        dbl("ead"),
        dbl("prev_ead"),
        "ead_change_pct",
        "ead_class_contrib_pct",
        dbl("collateral"),
        dbl("pd"),
        dbl("lgd"),
    )


def history_rows(data: ScopeData, window: ReportWindow) -> DataFrame:
    """History groups with their same-day factor and capital (decimal measures kept)."""
    groups = J.with_factor(from_day(data.groups, window.history_start), data.day_factors)
    adj = M.adjusted_rwa("rwa", "cva_rwa", "div_factor")
    return groups.select("*", adj.alias("adjusted_rwa"), M.capital(adj, data.scope).alias("capital"))


def capital_history(data: ScopeData, window: ReportWindow) -> DataFrame:
    """History report: one row per group from the history start, with capital."""
    return history_rows(data, window).select(
        *GROUP_KEYS,
        dbl("mark_to_market"),
        dbl("rwa"),
        dbl("cva_rwa"),
        "capital",
        dbl("ead"),
        dbl("collateral"),
        dbl("pd"),
        dbl("lgd"),
    )


def transaction_detail(trades: DataFrame, window: ReportWindow, placeholder: str = PLACEHOLDER_COUNTERPARTY) -> DataFrame:
    """Transaction rows since the start, minus the placeholder counterparty and null names.

    No entity, scope or clearing-house filter applies. ``mark_to_market`` is the
    exposure column and ``deal_id`` the facility id. One stage, no shuffle.
    """
    kept = since(trades, window.start).where(counterparty_not_in([placeholder]))
    return kept.select(
        "business_date",
        "risk_type",
        "counterparty",
        "product",
        "instrument",
        "entity",
        "source_system",
        "market_value",
        F.col("exposure").alias("mark_to_market"),
        "debit_mtm",
        "credit_mtm",
        "collateral",
        "collateral_type",
        F.col("facility_id").alias("deal_id"),
    )
