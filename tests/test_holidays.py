"""Days after a holiday are compared with the last snapshot before it, all others as in the usual report."""

from __future__ import annotations

import datetime as dt

from ccrlens.plans import capital, holidays
from tests.bags import assert_same_bag

AFTER_HOLIDAY, BEFORE_HOLIDAY = dt.date(2021, 10, 12), dt.date(2021, 10, 8)


def test_missing_weekdays_map_to_the_latest_earlier_one():
    days = [dt.date(2021, 10, d) for d in (6, 7, 10, 13, 14)]  # Friday 8 to Tuesday 12 are missing, Sunday 10 is a stray one
    assert holidays.missing_prior_weekdays(days, dt.date(2021, 10, 7)) == {dt.date(2021, 10, 8): days[1], dt.date(2021, 10, 12): days[1]}
    assert holidays.missing_prior_weekdays(days[:2], days[0]) == {}


def test_only_the_day_after_a_holiday_differs(spark, folder):
    found = holidays.otc_movement_across_holidays(spark, folder).collect()
    usual = capital.otc_movement_matched_class(spark, folder)
    assert_same_bag([r for r in found if r.business_date != AFTER_HOLIDAY], usual.where(usual.business_date != AFTER_HOLIDAY).collect())

    key = ("counterparty", "entity", "asset_class")
    history = capital.adjusted_rwa_capital(spark, folder)
    adjusted = {tuple(r[k] for k in key): r.adjusted_rwa for r in history.where(history.business_date == BEFORE_HOLIDAY).collect()}
    after = {tuple(r[k] for k in key): r.adjusted_rwa for r in history.where(history.business_date == AFTER_HOLIDAY).collect()}
    rows = [r for r in found if r.business_date == AFTER_HOLIDAY]
    assert {tuple(r[k] for k in key) for r in rows} == set(after)
    moved = 0
    for r in rows:
        own = tuple(r[k] for k in key)
        if adjusted.get(own) and after[own] is not None:
            assert abs(r.capital_diff - (after[own] - adjusted[own])) < 1e-5
            moved += r.capital_diff != 0
    assert moved > 10
    assert all(r.prev_ead is None for r in usual.where(usual.business_date == AFTER_HOLIDAY).collect())
