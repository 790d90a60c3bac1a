"""Each scoping and capital job equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from ccrlens.plans import capital, capital_sql, selection
from tests.bags import assert_same_bag, duck_rows, spark_rows

CASES = [
    (selection, name)
    for name in (
        "otc_scope", "cds_scope", "entity_filter", "risk_type_filter", "book_group_filter", "net_level_filter",
        "clearing_house_exclusion", "unknown_counterparty_exclusion", "since_date", "load_exposure_snapshots",
        "load_trade_snapshots", "next_business_day", "report_window_resolve",
    )
] + [
    (capital, name)
    for name in (
        "counterparty_rollup", "prior_rollup", "asset_class_ead", "portfolio_totals", "div_factor",
        "cds_div_factor", "adjusted_rwa_capital", "join_prior_counterparty", "join_prior_class_total",
        "join_factor", "join_prior_factor", "ead_change_pct", "ead_class_contrib_pct", "capital_diff",
        "otc_capital_movement", "cds_capital_movement", "otc_movement_matched_class",
        "cds_movement_matched_class", "otc_movement_scaled_diff", "otc_movement_late_prior",
        "otc_movement_all_windows", "otc_capital_history", "cds_capital_history", "transaction_detail",
        "extract_mtm", "extract_rwa", "extract_ead", "extract_pd", "extract_otc_capital",
        "extract_lgd", "extract_collateral", "extract_otc_history", "extract_cds_capital",
        "extract_cds_history", "extract_source_system",
    )
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, duck, folder, module, name):
    df = getattr(module, name)(spark, folder)
    sql = getattr(capital_sql, name.upper())
    expected_cols = [d[0] for d in duck.execute(sql).description]
    assert df.columns == expected_cols
    assert_same_bag(spark_rows(df), duck_rows(duck, sql), name)
