"""Date pivots against a plain grouping of the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ccrlens.plans import analysis, capital


def test_capital_pivot_by_date_matches_grouping(spark, folder):
    pivot = analysis.pivot_capital_by_date(spark, folder)
    history = capital.extract_otc_history(spark, folder)
    days = analysis.days_of(history)
    assert pivot.columns == ["counterparty", "asset_class"] + [d.isoformat() for d in days]
    sums = {
        (r[0], r[1], r[2]): r[3]
        for r in history.groupBy("counterparty", "asset_class", "business_date").agg(F.sum("capital")).collect()
    }
    cells = 0
    for row in pivot.collect():
        for day in days:
            got = row[day.isoformat()]
            want = sums.get((row["counterparty"], row["asset_class"], day))
            if want is None or got is None:
                assert got is None and want is None, (row["counterparty"], day)
            else:
                assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
                cells += 1
    assert cells == len([k for k, v in sums.items() if k[2] is not None and v is not None])


def test_row_count_pivot(spark, folder):
    detail = capital.extract_source_system(spark, folder)
    days = analysis.days_of(detail)[:3]
    pivot = analysis.pivot_by_date(detail, ("source_system",), days)
    total = sum(row[d.isoformat()] or 0 for row in pivot.collect() for d in days)
    assert total == detail.where(F.col("business_date").isin(days)).count()
