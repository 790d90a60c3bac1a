"""Drift of risk parameters, against the exact distance between both days' values."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ccrlens.plans import drift
from ccrlens.plans.context import CDS, OTC, ReportContext
from tests.bags import data_dir


def exact_distance(now: list[float], before: list[float]) -> float | None:
    if not now or not before:
        return None
    now, before = np.sort(now), np.sort(before)
    at = np.concatenate([now, before])
    return float(np.abs(np.searchsorted(now, at, "right") / len(now) - np.searchsorted(before, at, "right") / len(before)).max())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_exact_distances(spark, scale):
    folder = data_dir(scale)
    ctx = ReportContext.open(spark, folder)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in drift.risk_parameter_drift(spark, folder).collect()}
    expected = 0
    for scope in (OTC, CDS):
        values = defaultdict(list)
        for r in ctx.scope_data(scope).rows.select("business_date", "asset_class", *drift.MEASURES).collect():
            if r.business_date.weekday() < 5:
                for measure in drift.MEASURES:
                    values[r.business_date, r.asset_class, measure].append(r[measure])
        days = sorted({day for day, *_ in values})
        earlier = dict(zip(days[1:], days, strict=False))
        for (day, *rest), own in values.items():
            prev, count, nulls, distance = found[scope, day, *rest]
            now, before = ([float(x) for x in side if x is not None] for side in (own, values.get((earlier.get(day), *rest), [])))
            exact = exact_distance(now, before)
            assert (prev, count, nulls) == (earlier.get(day), len(now), len(own) - len(now))
            assert (distance is None) == (exact is None) and (exact is None or abs(distance - exact) <= 0.01)
            expected += 1
    assert len(found) == expected


def test_planted_shift_ranks_first(spark):
    rows = spark.range(30_000).select(
        F.date_add(F.lit("2021-09-06").cast("date"), (F.col("id") % 5).cast("int")).alias("business_date"),
        F.lit("IR").alias("asset_class"),
        *[(F.rand(k) * 10).alias(m) for k, m in enumerate(drift.MEASURES)],
    )
    moved = rows.withColumn("lgd", F.when(F.col("business_date") == "2021-09-08", F.col("lgd") * 1.5).otherwise(F.col("lgd")))
    first, second, third = drift.drift(moved).where("distance IS NOT NULL").orderBy(F.desc("distance")).limit(3).collect()
    assert {(r.business_date.day, r.measure) for r in (first, second)} == {(8, "lgd"), (9, "lgd")}
    assert abs(first.distance - 1 / 3) < 0.04 and third.distance < 0.05
    assert drift.drift(moved.limit(0)).count() == 0
