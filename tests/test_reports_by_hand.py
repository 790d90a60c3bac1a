"""Capital reports over a Friday and a Monday whose factors, capital and changes were worked out by hand.

All counterparties and amounts are made up for the test. The factors come out
even: 29.125 * sqrt(24^2 + 1024) / 2330 = 0.5 on Friday and
29.125 * sqrt(96^2 + 16384) / 5825 = 0.8 on Monday.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from ccrlens.plans import capital
from ccrlens.plans.context import OTC, ReportContext
from ccrlens.sources.snapshots import EXPOSURE_SCHEMA
from tests.bags import assert_same_bag

FRIDAY, SUNDAY, MONDAY, TUESDAY = (dt.datetime(2021, 9, day, tzinfo=dt.timezone.utc) for day in (24, 26, 27, 28))
MEASURES = ("ead", "rwa", "cva_rwa", "cva_a", "cva_b")
ROWS = [
    (FRIDAY, "ALPHA", "IR", "1000", "500", "1000", "10", "0.0000004"),
    (FRIDAY, "ALPHA", "FX", "400", "200", "400", "4", "0.0000002"),
    (FRIDAY, "BETA", "IR", "2000", "1000", "600", "6", "0.0000003"),
    (FRIDAY, "GONE", "IR", "1000", "300", "330", "4", "0.000000124"),
    (MONDAY, "ALPHA", "IR", "700", "350", "1200", "20", "0.000004"),
    (MONDAY, "ALPHA", "IR", "500", "250", "800", "16", "0.000002384"),
    (MONDAY, "ALPHA", "FX", "300", "150", "500", "10", "0.000002"),
    (MONDAY, "BETA", "IR", "2500", "1250", "2500", "40", "0.000006"),
    (MONDAY, "NEW", "FX", "600", "300", "825", "10", "0.000002"),
]
#: counterparty, asset_class, ead, prev_ead, capital, capital_diff, ead_change_pct, ead_class_contrib_pct
MOVEMENT = [
    ("ALPHA", "IR", 1200, 1000, 176, 1200, 20, 5),
    ("ALPHA", "IR", 1200, 400, 176, 1800, 200, 20),
    ("ALPHA", "FX", 300, 400, 44, 150, -25, -25),
    ("ALPHA", "FX", 300, 1000, 44, -450, -70, -175),
    ("BETA", "IR", 2500, 2000, 260, 1950, 25, 12.5),
    ("NEW", "FX", 600, None, 76.8, 0, 0, 0),
]
SAME_CLASS = [MOVEMENT[k] for k in (0, 2, 4, 5)]
COLUMNS = ("counterparty", "asset_class", "ead", "prev_ead", "capital", "capital_diff", "ead_change_pct", "ead_class_contrib_pct")


def exposure(day, counterparty, asset_class, *measures):
    row = dict.fromkeys(EXPOSURE_SCHEMA.names) | {
        "snapshot_date": day, "counterparty": counterparty, "asset_class": asset_class, "entity": "BANK",
        "risk_type": "PRE", "book_group": "OTC_1", "net_level": 0, "market_value": Decimal(100),
        "collateral": Decimal(10), "pd": Decimal(1), "lgd": Decimal(45), "loaded_at": day, "batch_id": 1,
    }
    return row | {name: Decimal(x) for name, x in zip(MEASURES, measures, strict=True)}


@pytest.fixture()
def written(spark, scratch_dir):
    """Writes exposure rows and the settings of one deployment, and returns their folder."""

    def write(rows, *more_windows):
        spark.createDataFrame([tuple(r[c] for c in EXPOSURE_SCHEMA.names) for r in rows], EXPOSURE_SCHEMA).write.parquet(f"{scratch_dir}/ccr_exposures.parquet")
        rules = [(scope, "BANK", "PRE", [f"{scope}_1"], 0, ["CCP"], 12.5, 2.33, 1e9, 0.08) for scope in ("OTC", "CDS")]
        schema = "scope string, entity string, risk_type string, book_groups array<string>, net_level int, excluded_counterparties array<string>, "
        schema += "rwa_multiplier double, quantile double, cva_b_scale double, capital_ratio double"
        spark.createDataFrame(rules, schema).write.parquet(f"{scratch_dir}/scope_rules.parquet")
        start, first = MONDAY.date(), dt.date(2021, 9, 1)
        windows = [("standard", start, FRIDAY.date(), first), ("late_prior", start, dt.date(2021, 9, 30), first), *more_windows]
        schema = "window_name string, start_date date, prior_start_date date, history_start_date date"
        spark.createDataFrame(windows, schema).write.parquet(f"{scratch_dir}/report_windows.parquet")
        return scratch_dir

    return write


def rows_of(report):
    return report.select(*COLUMNS).collect()


def test_movement_with_and_without_options(spark, written):
    folder = written([exposure(*r) for r in ROWS])
    assert_same_bag(rows_of(capital.otc_capital_movement(spark, folder)), MOVEMENT)
    assert_same_bag(rows_of(capital.otc_movement_matched_class(spark, folder)), SAME_CLASS)
    scaled = [(*r[:5], r[5] * 0.08, *r[6:]) for r in MOVEMENT]
    assert_same_bag(rows_of(capital.otc_movement_scaled_diff(spark, folder)), scaled)
    no_prior = [(*r[:3], None, r[4], 0, 0, 0) for r in SAME_CLASS]
    assert_same_bag(rows_of(capital.otc_movement_late_prior(spark, folder)), no_prior)
    summed = capital.otc_capital_movement(spark, folder).where("counterparty = 'ALPHA' AND asset_class = 'IR'")
    assert {(r.mark_to_market, r.collateral, r.pd, r.lgd) for r in summed.collect()} == {(200, 20, 2, 90)}


def test_all_runs_equal_the_single_runs(spark, written, capsys):
    """A Monday fed by a Friday and a Sunday, of which one run admits only the Sunday; more runs need no more joins."""
    rows = [exposure(*r) for r in ROWS] + changed({"snapshot_date": SUNDAY}, on(FRIDAY, "ALPHA"))[:1]
    rows += [exposure(TUESDAY, *r[1:]) for r in ROWS if r[0] == MONDAY]
    first = FRIDAY.date()
    folder = written(rows, ("sunday", MONDAY.date(), SUNDAY.date(), first), ("tuesday", TUESDAY.date(), None, first))
    report = capital.otc_movement_all_windows(spark, folder)
    report.explain()
    assert len(re.findall(r"Join \[", capsys.readouterr().out)) == 4
    found, ctx = report.collect(), ReportContext.open(spark, folder)
    assert {r.window_name for r in found} == {"standard", "late_prior", "sunday", "tuesday"}
    sizes = {}
    for name in ctx.settings.windows:
        own = capital.movement_report(ctx, OTC, ctx.window(name)).collect()
        assert_same_bag([tuple(r)[1:] for r in found if r.window_name == name], own, name)
        sizes[name] = len(own)
    assert sizes["standard"] > sizes["sunday"] > sizes["late_prior"]


def test_history(spark, written):
    found = capital.otc_capital_history(spark, written([exposure(*r) for r in ROWS])).collect()
    totals = {day.date(): sum(r.capital for r in found if r.business_date == day.date()) for day in (FRIDAY, MONDAY)}
    assert len(found) == 8
    assert totals == {FRIDAY.date(): pytest.approx(253.2), MONDAY.date(): pytest.approx(556.8)}


def changed(change, where):
    return [r | change if where(r) else r for r in (exposure(*r) for r in ROWS)]


def on(day, counterparty=None):
    return lambda r: r["snapshot_date"] == day and counterparty in (None, r["counterparty"])


EDGE_CASES = {
    "no prior exposure": (changed({"ead": Decimal(0)}, on(FRIDAY, "BETA")), {"BETA": (260, 1950, 0, 0)}),
    "no weight on the day": (changed({"cva_rwa": Decimal(0)}, on(MONDAY)), dict.fromkeys(("ALPHA", "BETA", "NEW"), (None,))),
    "root of a negative number": (changed({"cva_b": Decimal(-1)}, on(MONDAY)), dict.fromkeys(("ALPHA", "BETA", "NEW"), (None,))),
    "unknown weighted assets": (changed({"rwa": None}, on(MONDAY, "BETA")), {"BETA": (None, None)}),
    "snapshot a day later": (changed({"snapshot_date": TUESDAY}, on(MONDAY)), {"BETA": (260, 0, 0, 0)}),
}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_edge_cases(spark, written, case):
    rows, expected = EDGE_CASES[case]
    found = rows_of(capital.otc_capital_movement(spark, written(rows)))
    for counterparty, values in expected.items():
        own = [tuple(r)[4 : 4 + len(values)] for r in found if r.counterparty == counterparty]
        assert own and all(x == pytest.approx(values) if None not in values else x == values for x in own)


def test_rows_out_of_scope_change_nothing(spark, written):
    row = (MONDAY, "ALPHA", "IR", "9", "9", "9", "9", "9")
    others = [{"entity": "OTHER"}, {"risk_type": "POST"}, {"book_group": "BOND"}, {"net_level": 1}, {"counterparty": "CCP"}, {"counterparty": None}]
    rows = [exposure(*r) for r in ROWS] + [exposure(*row) | other for other in others]
    assert_same_bag(rows_of(capital.otc_capital_movement(spark, written(rows))), MOVEMENT)
