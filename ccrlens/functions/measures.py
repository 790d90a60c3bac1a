"""Risk measures of the capital reports as Spark column expressions.

The diversification factor spreads a scope's portfolio CVA capital charge over
its rows in proportion to their standalone CVA RWA (the standardised CVA charge
of Basel III: 2.33 is the 99% normal quantile and 12.5 turns capital into RWA).
Everything stays inside whole-stage codegen; no Python runs per row.

Null rules follow the reports: current values are never replaced by 0, so a
null input gives a null result. Divisions and the square root are guarded so
that a zero divisor or a negative radicand gives null, never an error, NaN or
infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ccrlens.config import Scope


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_factor(sum_cva_a: Column, sum_cva_b: Column, sum_cva_rwa: Column, scope: Scope) -> Column:
    """rwa_multiplier x quantile x sqrt(sum_cva_a^2 + sum_cva_b x scale) / sum_cva_rwa."""
    a = sum_cva_a.cast("double")
    b = sum_cva_b.cast("double")
    denom = sum_cva_rwa.cast("double")
    radicand = a * a + b * F.lit(scope.cva_b_scale)
    value = F.lit(scope.rwa_multiplier) * F.lit(scope.quantile) * F.sqrt(radicand) / denom
    return F.when((denom != 0) & (radicand >= 0), value)


def adjusted_rwa(rwa: str | Column, cva_rwa: str | Column, factor: str | Column) -> Column:
    """RWA plus the diversified CVA RWA: rwa + cva_rwa x factor."""
    return _col(rwa).cast("double") + _col(cva_rwa).cast("double") * _col(factor)


def capital(adj_rwa: Column, scope: Scope) -> Column:
    return adj_rwa * F.lit(scope.capital_ratio)


def guarded_change(current: Column, prior: Column) -> Column:
    """0 when the prior value is null or 0, otherwise current - prior."""
    return F.when(prior.isNull() | (prior == 0), F.lit(0.0)).otherwise(current - prior)


def _units(amount: Column) -> Column:
    """An amount with four decimal places as a whole number of its smallest units."""
    return (F.abs(amount.cast("decimal(32,4)")) * F.lit(10_000)).cast("decimal(38,0)")


def _round_pct(change: Column, base: Column) -> Column:
    """round(change x 100 / base, 2) with halves away from zero, decided on the exact value.

    Change and base are whole numbers of the same unit, so the number of
    hundredths is (2 x change x 10^4 + base) / (2 x base) without its remainder.
    """
    whole = _units(base)
    twice = F.lit(20_000) * _units(change) + whole
    hundredths = (twice - twice % (F.lit(2) * whole)) / (F.lit(2) * whole)
    sign = F.when((change < 0) == (base < 0), F.lit(1.0)).otherwise(F.lit(-1.0))
    return sign * hundredths.cast("double") / F.lit(100.0) + F.lit(0.0)


def ead_change_pct(ead: Column, prev_ead: Column) -> Column:
    """(ead - prev_ead) / prev_ead x 100 rounded to 2 places; 0 without a usable prior."""
    return F.when(prev_ead.isNull() | (prev_ead == 0), F.lit(0.0)).otherwise(
        _round_pct(ead - prev_ead, prev_ead)
    )


def ead_class_contrib_pct(ead: Column, prev_ead: Column, prev_class_ead: Column) -> Column:
    """(ead - prev_ead) x 100 / prev_class_ead rounded to 2 places; 0 without a usable prior."""
    return (
        F.when(prev_ead.isNull() | (prev_ead == 0), F.lit(0.0))
        .when(prev_class_ead.isNull() | (prev_class_ead == 0), F.lit(None).cast("double"))
        .otherwise(_round_pct(ead - prev_ead, prev_class_ead))
    )


def round_half_away(value: Column, base: Column) -> Column:
    """round(value x 100 / base, 2), halves away from zero, null when base is null or 0."""
    return F.when(base.isNotNull() & (base != 0), _round_pct(value, base))
