"""Each validation-analytics and data-quality job equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from ccrlens.plans import analysis, analysis_sql, quality, quality_sql
from tests.bags import assert_same_bag, duck_rows, spark_rows

CASES = [
    (analysis, analysis_sql, name)
    for name in (
        "missing_prior_days", "departed_counterparties", "new_counterparties", "class_contribution_gap",
        "capital_movement_by_class", "cds_capital_by_class", "counterparty_presence", "factor_change",
        "top_counterparties_by_capital", "capital_trend", "capital_trend_by_class", "cds_capital_trend",
        "scope_capital_by_day", "pivot_capital_by_class", "pivot_source_counts",
    )
] + [
    (quality, quality_sql, name)
    for name in (
        "batch_delivery_summary", "scope_filter_breakdown", "snapshot_quality_profile", "duplicate_exposure_rows",
        "late_loaded_rows", "excluded_name_variants", "weekend_snapshot_audit",
        "exposure_trade_mtm_reconciliation", "source_system_coverage", "trade_collateral_by_type",
    )
]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[n for _, _, n in CASES])
def test_matches_reference_sql(spark, duck, folder, module, sql_module, name):
    df = getattr(module, name)(spark, folder)
    sql = getattr(sql_module, name.upper())
    expected_cols = [d[0] for d in duck.execute(sql).description]
    assert df.columns == expected_cols
    assert_same_bag(spark_rows(df), duck_rows(duck, sql), name)
