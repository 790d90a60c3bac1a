"""Reference SQL of the data-quality jobs, for checking them in DuckDB."""

from __future__ import annotations

from ccrlens.plans.capital_sql import EXPOSURE_COLUMNS

_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"
_BD = _UTC_DAY.format(c="snapshot_date")
_LD = _UTC_DAY.format(c="loaded_at")

BATCH_DELIVERY_SUMMARY = f"""
SELECT table_name, batch_id, COUNT(*) AS rows, COUNT(DISTINCT business_date) AS business_dates,
       MIN(business_date) AS first_business_date, MAX(business_date) AS last_business_date,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(*) FILTER (WHERE counterparty IS NULL) AS null_counterparty
FROM (SELECT 'ccr_exposures' AS table_name, batch_id, {_BD} AS business_date, loaded_at, counterparty
      FROM ccr_exposures
      UNION ALL
      SELECT 'ccr_trades', batch_id, {_BD}, loaded_at, counterparty FROM ccr_trades) t
GROUP BY table_name, batch_id
"""


def _ok(pred: str) -> str:
    return f"COALESCE({pred}, FALSE)"


_OTC_ENTITY = "e.entity = o.entity"
_OTC_RISK = "e.risk_type = o.risk_type"
_OTC_BOOK = "list_contains(o.book_groups, e.book_group)"
_CDS_BOOK = "list_contains(c.book_groups, e.book_group)"
_NET = "e.net_level = o.net_level"
_EXCL = "(e.counterparty IS NOT NULL AND NOT list_contains(o.excluded_counterparties, e.counterparty))"
_OTC_KEPT = f"({_OTC_ENTITY} AND {_OTC_RISK} AND {_OTC_BOOK} AND {_NET} AND {_EXCL})"
_CDS_KEPT = (
    "(e.entity = c.entity AND list_contains(c.book_groups, e.book_group) AND e.net_level = c.net_level "
    "AND e.counterparty IS NOT NULL AND NOT list_contains(c.excluded_counterparties, e.counterparty))"
)
_RULES = "(SELECT * FROM scope_rules WHERE scope = 'OTC') o, (SELECT * FROM scope_rules WHERE scope = 'CDS') c"

SCOPE_FILTER_BREAKDOWN = f"""
SELECT {_UTC_DAY.format(c='e.snapshot_date')} AS business_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {_ok(_OTC_KEPT)}) AS otc_kept,
       COUNT(*) FILTER (WHERE {_ok(_CDS_KEPT)}) AS cds_kept,
       COUNT(*) FILTER (WHERE NOT {_ok(_OTC_ENTITY)}) AS fail_entity,
       COUNT(*) FILTER (WHERE NOT {_ok(_OTC_RISK)}) AS fail_risk_type,
       COUNT(*) FILTER (WHERE NOT {_ok(_OTC_BOOK)}) AS fail_otc_book_group,
       COUNT(*) FILTER (WHERE NOT {_ok(_CDS_BOOK)}) AS fail_cds_book_group,
       COUNT(*) FILTER (WHERE NOT {_ok(_NET)}) AS fail_net_level,
       COUNT(*) FILTER (WHERE NOT {_ok(_EXCL)}) AS fail_excluded
FROM ccr_exposures e, {_RULES}
GROUP BY 1
"""

SNAPSHOT_QUALITY_PROFILE = f"""
WITH e AS (SELECT {_BD} AS business_date, * FROM ccr_exposures),
d AS (SELECT business_date, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM e) x GROUP BY business_date)
SELECT e.business_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE counterparty IS NULL) AS null_counterparty,
       COUNT(*) FILTER (WHERE asset_class IS NULL) AS null_asset_class,
       COUNT(*) FILTER (WHERE ead IS NULL) AS null_ead,
       COUNT(*) FILTER (WHERE rwa IS NULL) AS null_rwa,
       COUNT(*) FILTER (WHERE ead = 0) AS zero_ead,
       COUNT(*) FILTER (WHERE epoch_us(snapshot_date) % 86400000000 <> 0) AS timed_rows,
       COUNT(*) FILTER (WHERE {_LD} - e.business_date > 1) AS late_rows,
       COUNT(*) - MAX(d.distinct_rows) AS repeated_rows
FROM e JOIN d ON d.business_date = e.business_date
GROUP BY e.business_date
"""

DUPLICATE_EXPOSURE_ROWS = f"""
SELECT {EXPOSURE_COLUMNS}, COUNT(*) AS copies FROM ccr_exposures
GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_LOADED_ROWS = f"""
SELECT business_date, batch_id, COUNT(*) AS rows, CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM (SELECT {_BD} AS business_date, batch_id, {_LD} - {_BD} AS delay FROM ccr_exposures) t
WHERE delay > 1 GROUP BY business_date, batch_id
"""

EXCLUDED_NAME_VARIANTS = f"""
WITH names AS (SELECT DISTINCT unnest(excluded_counterparties) AS name FROM scope_rules)
SELECT e.counterparty, n.name AS matches_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {_ok(_OTC_KEPT)}) AS otc_rows,
       COUNT(*) FILTER (WHERE {_ok(_CDS_KEPT)}) AS cds_rows
FROM ccr_exposures e JOIN names n ON lower(trim(e.counterparty)) = lower(trim(n.name)), {_RULES}
WHERE e.counterparty NOT IN (SELECT name FROM names)
GROUP BY e.counterparty, n.name
"""

WEEKEND_SNAPSHOT_AUDIT = f"""
SELECT table_name, business_date, COUNT(*) AS rows, COUNT(DISTINCT counterparty) AS counterparties
FROM (SELECT 'ccr_exposures' AS table_name, {_BD} AS business_date, counterparty FROM ccr_exposures
      UNION ALL SELECT 'ccr_trades', {_BD}, counterparty FROM ccr_trades) t
WHERE isodow(business_date) IN (6, 7)
GROUP BY table_name, business_date
"""

EXPOSURE_TRADE_MTM_RECONCILIATION = f"""
WITH e AS (SELECT {_BD} AS business_date, counterparty, SUM(market_value) AS m FROM ccr_exposures
           WHERE counterparty IS NOT NULL GROUP BY 1, 2),
t AS (SELECT {_BD} AS business_date, counterparty, SUM(market_value) AS m FROM ccr_trades
      WHERE counterparty IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(e.business_date, t.business_date) AS business_date, COALESCE(e.counterparty, t.counterparty)
         AS counterparty,
       CAST(e.m AS DOUBLE) AS exposure_mtm, CAST(t.m AS DOUBLE) AS trade_mtm,
       CASE WHEN e.m IS NULL AND t.m IS NULL THEN NULL
            ELSE CAST(COALESCE(e.m, 0) - COALESCE(t.m, 0) AS DOUBLE) END AS difference
FROM e FULL OUTER JOIN t ON e.business_date = t.business_date AND e.counterparty = t.counterparty
"""

SOURCE_SYSTEM_COVERAGE = f"""
SELECT source_system, COUNT(*) AS rows, COUNT(DISTINCT counterparty) AS counterparties,
       COUNT(DISTINCT facility_id) AS facilities, MIN({_BD}) AS first_date, MAX({_BD}) AS last_date
FROM ccr_trades GROUP BY source_system
"""

TRADE_COLLATERAL_BY_TYPE = f"""
SELECT {_BD} AS business_date, collateral_type, CAST(SUM(collateral) AS DOUBLE) AS collateral, COUNT(*) AS rows
FROM ccr_trades GROUP BY 1, 2
"""
