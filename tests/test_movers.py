"""Explanations of a day's change in exposure, against plain sums over all groups."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from pyspark.sql import functions as F

from ccrlens.plans import capital, movers
from tests.bags import assert_same_bag, data_dir

FIXED = [c for n in (1, 2, 3) for c in combinations(range(3), n)]


def plain_explanation(rows: list[tuple]) -> list[tuple]:
    """``rows``: (date, source system, product, counterparty, amount)."""
    sums = defaultdict(Decimal)
    for day, *values, amount in rows:
        for fixed in FIXED:
            sums[day, fixed, tuple(values[k] for k in fixed)] += amount or 0
    days = sorted({r[0] for r in rows})
    found = []
    for before, day in zip(days, days[1:], strict=False):
        change = {key: sums.get((day, *key), 0) - sums.get((before, *key), 0) for key in {k[1:] for k in sums if k[0] in (before, day)}}
        total = defaultdict(Decimal)
        for (fixed, _), x in change.items():
            total[fixed] += abs(x)
        large = {k: x for k, x in change.items() if total[k[0]] and abs(x) * 10 >= total[k[0]]}

        def explained(key):
            own = dict(zip(*key, strict=True)).items()
            return any(k != key and own <= dict(zip(*k, strict=True)).items() and abs(x) * 2 > abs(large[key]) for k, x in large.items())

        kept = {k: x for k, x in large.items() if not explained(k)}
        for (fixed, values), x in kept.items():
            own = dict(zip(fixed, values, strict=True))
            rank = 1 + sum(abs(y) > abs(x) for y in kept.values())
            named = ",".join(movers.ATTRIBUTES[k] for k in fixed)
            found.append((day, named, *[own.get(k) for k in range(3)], before, float(x), float(abs(x) / total[fixed]), rank))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_plain_sums(spark, scale):
    folder = data_dir(scale)
    detail = capital.transaction_detail(spark, folder).select("business_date", *movers.ATTRIBUTES, "mark_to_market").collect()
    expected = plain_explanation([tuple(r) for r in detail if r.business_date.weekday() < 5])
    assert expected
    assert_same_bag(movers.exposure_change_explained(spark, folder).collect(), expected)


def test_a_lost_feed_comes_first(spark):
    """Made-up trades: one system's swaps are missing on the second day; a null system is a group of its own."""
    first, second = dt.date(2021, 9, 6), dt.date(2021, 9, 7)
    trades = [(day, s, p, f"C{k}", Decimal(100 + k)) for day in (first, second) for s in ("A", "B", None) for p in ("SWAP", "FORWARD") for k in range(20)]
    trades = [t for t in trades if t[:3] != (second, "A", "SWAP")] + [(second, None, "SWAP", "C1", Decimal(400)), (second, "B", "SWAP", "C2", None)]
    table = spark.createDataFrame(trades, "business_date date, source_system string, product string, counterparty string, mark_to_market decimal(20,4)")
    changes = movers.day_changes(table)
    found = movers.explained(changes).collect()
    assert_same_bag(found, plain_explanation(trades))
    top = next(r for r in found if r["rank"] == 1)
    assert (top.fixes, top.source_system, top["product"], top.change) == ("source_system,product", "A", "SWAP", -2190.0)
    assert sum(r.change for r in changes.collect()) == -2190 + 400
    assert movers.explained(movers.day_changes(table.limit(0))).count() == 0


def test_changes_of_a_combination_stay_in_one_partition(spark):
    """Made-up trades with nulls in every attribute and repeated rows; counterparties trade on some days only."""
    days = [dt.date(2021, 9, d) for d in (6, 7, 9)]
    names = [None, "", *[f"C{k}" for k in range(30)]]
    trades = [(day, s, p, c, Decimal(k * 7 % 50 + n)) for n, day in enumerate(days) for s in ("A", None) for p in ("SWAP", None) for k, c in enumerate(names) if (k + n) % 4]
    trades += trades[::5] + [(days[1], "A", "SWAP", "C1", Decimal(9000)), (days[2], None, None, None, None)]
    table = spark.createDataFrame(trades, "business_date date, source_system string, product string, counterparty string, mark_to_market decimal(20,4)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = movers.day_changes(table)
        places = changes.select(*movers.ATTRIBUTES, F.spark_partition_id().alias("place")).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.place for r in places}) > 1
    assert len(places) == len({t[1:4] for t in trades})
    assert_same_bag(movers.explained(changes).collect(), plain_explanation(trades))
