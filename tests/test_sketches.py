"""Sketch-based dashboards against exact brute-force answers over the same rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ccrlens.plans import capital, sketches
from ccrlens.plans.context import OTC, ReportContext


def test_distinct_counterparties_within_sketch_error(spark, folder):
    approx = {r["business_date"]: r["approx_counterparties"] for r in sketches.approx_distinct_counterparties(spark, folder).collect()}
    rows = ReportContext.open(spark, folder).scope_data(OTC).rows
    exact = {r[0]: r[1] for r in rows.groupBy("business_date").agg(F.countDistinct("counterparty")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_ead_quantiles_within_rank_error(spark, folder):
    out = sketches.approx_ead_quantiles(spark, folder).collect()
    rows = ReportContext.open(spark, folder).scope_data(OTC).rows.where(F.col("ead").isNotNull())
    values: dict = {}
    for r in rows.select("business_date", "asset_class", F.col("ead").cast("double")).collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert len(out) == len(values)
    for r in out:
        vals = sorted(values[(r["business_date"], r["asset_class"])])
        assert r["rows"] == len(vals)
        assert vals[0] <= r["p50"] <= r["p90"] <= r["p99"] <= vals[-1]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = sum(1 for v in vals if v <= got)
            assert abs(rank - q * len(vals)) <= 1 + len(vals) / sketches.QUANTILE_ACCURACY + 1


def test_heavy_counterparties_are_exact_shares(spark, folder):
    out = {r["counterparty"]: r["share"] for r in sketches.approx_heavy_counterparties(spark, folder).collect()}
    raw = ReportContext.open(spark, folder).exposures_raw()
    total = raw.count()
    counts = {r[0]: r[1] for r in raw.where(F.col("counterparty").isNotNull()).groupBy("counterparty").count().collect()}
    cut = (sketches.HEAVY_SHARE + sketches.HEAVY_FLOOR) / 2
    expected = {k: v / total for k, v in counts.items() if v / total >= cut}
    assert out.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(out[k] - v) < 1e-12


def test_outlier_capital_equals_history(spark, folder):
    """Days after two snapshot days count each group once, like any other."""
    scored = {(r[0], r[1]): r[2] for r in sketches.movement_outlier_model(spark, folder).select("business_date", "counterparty", "capital").collect()}
    history = capital.otc_capital_history(spark, folder).groupBy("business_date", "counterparty").agg(F.sum("capital")).collect()
    start = min(day for day, _ in scored)
    expected = {(r[0], r[1]): r[2] for r in history if r[0] >= start}
    assert scored.keys() == expected.keys()
    for key, value in expected.items():
        assert (scored[key] is None) == (value is None)
        assert value is None or math.isclose(scored[key], value, rel_tol=1e-9, abs_tol=1e-6)


def test_few_movements_are_outliers_and_a_jump_is_one(spark, folder):
    flagged = sketches.movement_outlier_model(spark, folder).groupBy("business_date").agg(F.avg(F.col("is_outlier").cast("int"))).collect()
    assert sum(share for _, share in flagged) / len(flagged) < 0.05
    days = [dt.date(2021, 9, d) for d in (6, 7, 8, 9, 10, 13, 14)]
    rows = [(day, f"made up {k}", 100.0 * k + j, 900.0 * k + j) for j, day in enumerate(days) for k in range(1, 30)]
    rows[4 * 29 + 7] = (days[4], "made up 8", 8000.0, 7204.0)
    scored = sketches.score_movements(spark.createDataFrame(rows, "business_date date, counterparty string, capital double, ead double"), days[1])
    assert {(r.business_date, r.counterparty) for r in scored.collect() if r.is_outlier} == {(days[4], "made up 8"), (days[5], "made up 8")}
