"""Row filters of the report scopes.

Every test compares text exactly as stored (case, spaces and accents count), and
a null in a tested column drops the row, as SQL equality does. The predicates
use literals taken from the scope rules so that Catalyst pushes them into the
Parquet or JDBC scan. Date bounds are applied twice: once on ``business_date``
(the definition) and once on the raw timestamp (an equivalent bound the scan
can use for row-group and partition skipping).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccrlens.config import PLACEHOLDER_COUNTERPARTY, Scope
from ccrlens.functions.dates import utc_midnight


def entity_is(scope: Scope) -> Column:
    return F.col("entity") == F.lit(scope.entity)


def risk_type_is(scope: Scope) -> Column:
    """Risk-type test; a scope without a risk type (CDS) has no test at all."""
    if scope.risk_type is None:
        return F.lit(True)
    return F.col("risk_type") == F.lit(scope.risk_type)


def book_group_in(scope: Scope) -> Column:
    return F.col("book_group").isin(list(scope.book_groups))


def net_level_is(scope: Scope) -> Column:
    return F.col("net_level") == F.lit(scope.net_level)


def counterparty_not_in(names: tuple[str, ...] | list[str]) -> Column:
    """Counterparty present and equal to none of ``names`` (a plain NOT IN drops nulls too)."""
    cp = F.col("counterparty")
    if not names:
        return cp.isNotNull()
    return cp.isNotNull() & ~cp.isin(list(names))


def not_excluded(scope: Scope) -> Column:
    return counterparty_not_in(scope.excluded_counterparties)


def in_scope(scope: Scope) -> Column:
    """All tests of a scope joined by AND."""
    return entity_is(scope) & risk_type_is(scope) & book_group_in(scope) & net_level_is(scope) & not_excluded(scope)


def scoped(exposures: DataFrame, scope: Scope) -> DataFrame:
    """Exposure rows (with ``business_date``) that belong to one scope; repeats kept."""
    return exposures.where(in_scope(scope))


def since(df: DataFrame, day: dt.date, date_col: str = "business_date", ts_col: str | None = "snapshot_date") -> DataFrame:
    """Keep rows dated on or after ``day`` (inclusive, no upper bound)."""
    cond = F.col(date_col) >= F.lit(day)
    if ts_col is not None and ts_col in df.columns:
        cond = (F.col(ts_col) >= utc_midnight(day)) & cond
    return df.where(cond)


def since_utc_date(raw: DataFrame, day: dt.date, ts_col: str = "snapshot_date") -> DataFrame:
    """Keep raw rows whose timestamp falls on or after 00:00 UTC of ``day``."""
    return raw.where(F.col(ts_col) >= utc_midnight(day))


def drop_placeholder(df: DataFrame, placeholder: str = PLACEHOLDER_COUNTERPARTY) -> DataFrame:
    """Drop rows booked to the placeholder counterparty and rows without a counterparty."""
    return df.where(counterparty_not_in([placeholder]))


def drop_clearing_houses(df: DataFrame, scope: Scope) -> DataFrame:
    """Drop rows of the scope's clearing houses and rows without a counterparty."""
    return df.where(counterparty_not_in(scope.clearing_houses))
