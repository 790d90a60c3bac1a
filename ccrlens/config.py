"""Report scopes, report windows and capital constants.

A scope is the set of filters that selects one book of the bank (over-the-counter
derivatives or credit default swaps) together with the constants used to turn its
credit valuation adjustment (CVA) terms into a diversification factor and capital.
A report window holds the three inclusive lower date bounds of one report run.

Both come from two fixed parameter tables (``scope_rules`` with one row per scope,
``report_windows`` with one row per configured run). They never grow with the
exposure data, so they are read once into plain Python values and used as
literals: literal predicates are what Parquet and JDBC sources can push down.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Name of the placeholder counterparty that the transaction detail drops.
PLACEHOLDER_COUNTERPARTY = "UNKNOWN"

# The five asset-class codes the pivots spread into columns, in display order.
ASSET_CLASSES = ("IR", "FX", "CREDIT", "EQUITY", "COMMODITY")


@dataclass(frozen=True)
class Scope:
    """One report scope: which exposure rows count and how capital is derived."""

    name: str
    entity: str
    risk_type: str | None
    book_groups: tuple[str, ...]
    net_level: int
    excluded_counterparties: tuple[str, ...]
    rwa_multiplier: float = 12.5
    quantile: float = 2.33
    cva_b_scale: float = 1e9
    capital_ratio: float = 0.08

    @property
    def clearing_houses(self) -> tuple[str, ...]:
        """Excluded names other than the placeholder counterparty."""
        return tuple(n for n in self.excluded_counterparties if n != PLACEHOLDER_COUNTERPARTY)


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive lower bounds of one report run; nothing sets an upper bound.

    ``prior_start`` may be later than ``start`` (a legal, if odd, setting that
    leaves the first current days without prior values).
    """

    name: str
    start: dt.date
    prior_start: dt.date
    history_start: dt.date

    @property
    def earliest(self) -> dt.date:
        return min(self.start, self.prior_start)


def business_day_before(day: dt.date) -> dt.date:
    """The business day before ``day``: Friday for a Monday or Sunday, else the day before."""
    weekday = day.weekday()  # Monday is 0
    if weekday == 0:
        return day - dt.timedelta(days=3)
    if weekday == 6:
        return day - dt.timedelta(days=2)
    return day - dt.timedelta(days=1)


@dataclass(frozen=True)
class ReportSettings:
    """All scopes and windows of a deployment, read from the parameter tables."""

    scopes: dict[str, Scope] = field(default_factory=dict)
    windows: dict[str, ReportWindow] = field(default_factory=dict)

    def scope(self, name: str) -> Scope:
        return self.scopes[name]

    def window(self, name: str = "standard") -> ReportWindow:
        return self.windows[name]


def scopes_from_rules(rules: DataFrame) -> dict[str, Scope]:
    """Read the scope_rules table (one row per scope, never grows) into ``Scope`` values."""
    out: dict[str, Scope] = {}
    for r in rules.collect():
        out[r["scope"]] = Scope(
            name=r["scope"],
            entity=r["entity"],
            risk_type=r["risk_type"],
            book_groups=tuple(r["book_groups"] or ()),
            net_level=int(r["net_level"]),
            excluded_counterparties=tuple(r["excluded_counterparties"] or ()),
            rwa_multiplier=float(r["rwa_multiplier"]),
            quantile=float(r["quantile"]),
            cva_b_scale=float(r["cva_b_scale"]),
            capital_ratio=float(r["capital_ratio"]),
        )
    return out


def windows_from_table(windows: DataFrame) -> dict[str, ReportWindow]:
    """Read report_windows (one row per run, never grows), filling a missing prior start."""
    out: dict[str, ReportWindow] = {}
    for r in windows.collect():
        start = r["start_date"]
        prior = r["prior_start_date"] or business_day_before(start)
        out[r["window_name"]] = ReportWindow(r["window_name"], start, prior, r["history_start_date"])
    return out
