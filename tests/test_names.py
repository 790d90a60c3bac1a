"""Names spelled almost alike, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ccrlens.plans import names
from ccrlens.plans.context import ReportContext
from tests.bags import assert_same_bag, data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(ours: list[str | None], theirs: list[str | None]) -> list[tuple]:
    left, right = (Counter(x for x in side if x is not None) for side in (ours, theirs))
    found = []
    for a, n in left.items():
        for b, m in right.items():
            x, y = a.strip(" ").upper(), b.strip(" ").upper()
            if a != b and abs(len(x) - len(y)) <= 2 and (apart := edits(x, y)) <= 2:
                found.append((a, b, apart, n, m, a in right, b in left))
    return found


def test_equals_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    ours, theirs = ([pick.choice(("", " ")) + "".join(pick.choices("abBé ", k=pick.randint(0, 9))) for _ in range(150)] + [None, "", "AB"] for _ in "xy")
    tables = [spark.createDataFrame([(x,) for x in side], "counterparty string") for side in (ours, theirs)]
    expected = all_pairs(ours, theirs)
    assert len(expected) > 500
    assert_same_bag(names.name_matches(*tables).collect(), expected)
    assert names.name_matches(tables[0].limit(0), tables[1]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_tables(spark, scale):
    folder = data_dir(scale)
    ctx = ReportContext.open(spark, folder)
    ours, theirs = ([r[0] for r in rows.select("counterparty").collect()] for rows in (ctx.exposures_raw(), ctx.trades_raw()))
    assert_same_bag(names.counterparty_name_matches(spark, folder).collect(), all_pairs(ours, theirs))
