"""Reference SQL of the scoping and capital jobs, for checking them in DuckDB.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (ccr_exposures, ccr_trades, scope_rules,
report_windows). The movement queries are written the long way, one
aggregate per branch straight from the scoped rows, so they also check that
deriving every branch from one shared rollup is exact.
"""

from __future__ import annotations

EXPOSURE_COLUMNS = (
    "snapshot_date, counterparty, entity, asset_class, risk_type, book_group, net_level, market_value, ead, rwa, "
    "cva_rwa, cva_a, cva_b, collateral, pd, lgd, loaded_at, batch_id"
)

_BASE = """
WITH e AS (
  SELECT CAST(timezone('UTC', snapshot_date) AS DATE) AS business_date, * FROM ccr_exposures
),
w AS (
  SELECT window_name, start_date AS s,
         COALESCE(prior_start_date,
                  start_date - CAST(CASE isodow(start_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS INTEGER)) AS p,
         history_start_date AS h
  FROM report_windows
),
sw AS (SELECT * FROM w WHERE window_name = '{window}'),
"""


def _scoped(name: str, scope: str) -> str:
    return f"""
{name} AS (
  SELECT e.* FROM e JOIN scope_rules r ON r.scope = '{scope}'
  WHERE e.entity = r.entity
    AND (r.risk_type IS NULL OR e.risk_type = r.risk_type)
    AND list_contains(r.book_groups, e.book_group)
    AND e.net_level = r.net_level
    AND e.counterparty IS NOT NULL
    AND NOT list_contains(r.excluded_counterparties, e.counterparty)
),
{name}_rule AS (SELECT * FROM scope_rules WHERE scope = '{scope}'),
"""


def _factor(name: str, rows: str) -> str:
    return f"""
{name} AS (
  SELECT t.business_date,
         CASE WHEN t.c <> 0 AND t.a * t.a + t.b * r.cva_b_scale >= 0
              THEN r.rwa_multiplier * r.quantile * sqrt(t.a * t.a + t.b * r.cva_b_scale) / t.c END AS div_factor
  FROM (SELECT business_date, CAST(SUM(cva_a) AS DOUBLE) AS a, CAST(SUM(cva_b) AS DOUBLE) AS b,
               CAST(SUM(cva_rwa) AS DOUBLE) AS c
        FROM {rows} GROUP BY business_date) t, {rows}_rule r
),
"""


def _groups(name: str, rows: str) -> str:
    return f"""
{name} AS (
  SELECT business_date, counterparty, entity, asset_class,
         SUM(market_value) AS mark_to_market, SUM(rwa) AS rwa, SUM(cva_rwa) AS cva_rwa, SUM(ead) AS ead,
         SUM(collateral) AS collateral, SUM(pd) AS pd, SUM(lgd) AS lgd, SUM(cva_a) AS cva_a, SUM(cva_b) AS cva_b
  FROM {rows} GROUP BY business_date, counterparty, entity, asset_class
),
"""


def _nbd(col: str) -> str:
    return f"({col} + CAST(CASE WHEN isodow({col}) = 5 THEN 3 ELSE 1 END AS INTEGER))"


def _pct(num: str, base: str) -> str:
    change, whole = f"CAST(abs({num}) * 10000 AS HUGEINT)", f"CAST(abs({base}) * 10000 AS HUGEINT)"
    hundredths = f"((20000 * {change} + {whole}) // (2 * {whole}))"
    return f"(sign({num}) * sign({base}) * CAST({hundredths} AS DOUBLE) / 100 + 0.0)"


def _with(scope: str, window: str = "standard") -> str:
    return _BASE.format(window=window) + _scoped("sc", scope) + _groups("g", "sc") + _factor("f", "sc")


def _movement(scope: str, window: str = "standard", match_class: bool = False, scaled: bool = False) -> str:
    class_cond = " AND pg.prior_asset_class = cg.asset_class" if match_class else ""
    diff = "CASE WHEN prev_adj IS NULL OR prev_adj = 0 THEN 0.0 ELSE adj - prev_adj END"
    if scaled:
        diff = f"({diff}) * (SELECT capital_ratio FROM sc_rule)"
    return (
        _with(scope, window)
        + f"""
cg AS (
  SELECT g.business_date, g.counterparty, g.entity, g.asset_class, g.mark_to_market, g.rwa, g.cva_rwa,
         g.ead, g.collateral, g.pd, g.lgd
  FROM g, sw WHERE g.business_date >= sw.s
),
pg AS (
  SELECT {_nbd('business_date')} AS business_date, counterparty, asset_class AS prior_asset_class,
         SUM(ead) AS prev_ead, SUM(rwa) AS prev_rwa, SUM(cva_rwa) AS prev_cva_rwa
  FROM sc, sw WHERE sc.business_date >= sw.p
  GROUP BY sc.business_date, counterparty, entity, asset_class
),
pc AS (
  SELECT {_nbd('business_date')} AS business_date, asset_class, SUM(ead) AS prev_class_ead
  FROM sc, sw WHERE sc.business_date >= sw.p
  GROUP BY sc.business_date, asset_class
),
pf AS (
  SELECT {_nbd('f.business_date')} AS business_date, f.div_factor AS prev_div_factor
  FROM f, sw WHERE f.business_date >= sw.p
),
j AS (
  SELECT cg.*, pg.prev_ead, pg.prev_rwa, pg.prev_cva_rwa, pc.prev_class_ead,
         CAST(cg.rwa AS DOUBLE) + CAST(cg.cva_rwa AS DOUBLE) * f.div_factor AS adj,
         CAST(pg.prev_rwa AS DOUBLE) + CAST(pg.prev_cva_rwa AS DOUBLE) * pf.prev_div_factor AS prev_adj
  FROM cg
  LEFT JOIN f ON f.business_date = cg.business_date
  LEFT JOIN pg ON pg.business_date = cg.business_date AND pg.counterparty = cg.counterparty{class_cond}
  LEFT JOIN pc ON pc.business_date = cg.business_date AND pc.asset_class = cg.asset_class
  LEFT JOIN pf ON pf.business_date = cg.business_date
)
SELECT business_date, counterparty, entity, asset_class,
       CAST(mark_to_market AS DOUBLE) AS mark_to_market, CAST(rwa AS DOUBLE) AS rwa,
       CAST(cva_rwa AS DOUBLE) AS cva_rwa,
       adj * (SELECT capital_ratio FROM sc_rule) AS capital,
       {diff} AS capital_diff,
       CAST(ead AS DOUBLE) AS ead, CAST(prev_ead AS DOUBLE) AS prev_ead,
       CASE WHEN prev_ead IS NULL OR prev_ead = 0 THEN 0.0 ELSE {_pct('ead - prev_ead', 'prev_ead')} END
         AS ead_change_pct,
       CASE WHEN prev_ead IS NULL OR prev_ead = 0 THEN 0.0
            WHEN prev_class_ead IS NULL OR prev_class_ead = 0 THEN NULL
            ELSE {_pct('ead - prev_ead', 'prev_class_ead')} END AS ead_class_contrib_pct,
       CAST(collateral AS DOUBLE) AS collateral, CAST(pd AS DOUBLE) AS pd, CAST(lgd AS DOUBLE) AS lgd
FROM j
"""
    )


def _history(scope: str) -> str:
    return (
        _with(scope)
        + """
x AS (SELECT 1)
SELECT g.business_date, g.counterparty, g.entity, g.asset_class,
       CAST(g.mark_to_market AS DOUBLE) AS mark_to_market, CAST(g.rwa AS DOUBLE) AS rwa,
       CAST(g.cva_rwa AS DOUBLE) AS cva_rwa,
       (CAST(g.rwa AS DOUBLE) + CAST(g.cva_rwa AS DOUBLE) * f.div_factor) * (SELECT capital_ratio FROM sc_rule)
         AS capital,
       CAST(g.ead AS DOUBLE) AS ead, CAST(g.collateral AS DOUBLE) AS collateral,
       CAST(g.pd AS DOUBLE) AS pd, CAST(g.lgd AS DOUBLE) AS lgd
FROM g JOIN sw ON g.business_date >= sw.h LEFT JOIN f ON f.business_date = g.business_date
"""
    )


def _raw_filter(predicate: str) -> str:
    cols = ", ".join(f"e.{c.strip()}" for c in EXPOSURE_COLUMNS.split(","))
    return f"SELECT {cols} FROM ccr_exposures e, (SELECT * FROM scope_rules WHERE scope = 'OTC') r WHERE {predicate}"


OTC_SCOPE = _BASE.format(window="standard") + _scoped("sc", "OTC") + "x AS (SELECT 1) SELECT * FROM sc"
CDS_SCOPE = _BASE.format(window="standard") + _scoped("sc", "CDS") + "x AS (SELECT 1) SELECT * FROM sc"

ENTITY_FILTER = _raw_filter("e.entity = r.entity")
RISK_TYPE_FILTER = _raw_filter("e.risk_type = r.risk_type")
BOOK_GROUP_FILTER = _raw_filter("list_contains(r.book_groups, e.book_group)")
NET_LEVEL_FILTER = _raw_filter("e.net_level = r.net_level")
CLEARING_HOUSE_EXCLUSION = _raw_filter(
    "e.counterparty IS NOT NULL AND NOT list_contains("
    "list_filter(r.excluded_counterparties, lambda x: x <> 'UNKNOWN'), e.counterparty)"
)
UNKNOWN_COUNTERPARTY_EXCLUSION = f"SELECT {EXPOSURE_COLUMNS} FROM ccr_exposures WHERE counterparty <> 'UNKNOWN'"
SINCE_DATE = f"""
SELECT {EXPOSURE_COLUMNS} FROM ccr_exposures
WHERE CAST(timezone('UTC', snapshot_date) AS DATE) >=
      (SELECT start_date FROM report_windows WHERE window_name = 'standard')
"""

LOAD_EXPOSURE_SNAPSHOTS = f"SELECT CAST(timezone('UTC', snapshot_date) AS DATE) AS business_date, {EXPOSURE_COLUMNS} FROM ccr_exposures"
LOAD_TRADE_SNAPSHOTS = """
SELECT CAST(timezone('UTC', snapshot_date) AS DATE) AS business_date, snapshot_date, risk_type, counterparty, product,
       instrument, entity, source_system, market_value, exposure, debit_mtm, credit_mtm, collateral, collateral_type,
       facility_id, loaded_at, batch_id
FROM ccr_trades
"""

NEXT_BUSINESS_DAY = f"""
SELECT business_date, upper(dayname(business_date)) AS weekday, {_nbd('business_date')} AS next_business_day,
       COUNT(*) AS rows
FROM (SELECT CAST(timezone('UTC', snapshot_date) AS DATE) AS business_date FROM ccr_exposures) t
GROUP BY business_date
"""

REPORT_WINDOW_RESOLVE = _BASE.format(window="standard") + """
x AS (SELECT 1)
SELECT window_name, s AS start_date, p AS prior_start_date, h AS history_start_date FROM w
"""

COUNTERPARTY_ROLLUP = _with("OTC") + """
x AS (SELECT 1)
SELECT business_date, counterparty, entity, asset_class, CAST(mark_to_market AS DOUBLE) AS mark_to_market,
       CAST(rwa AS DOUBLE) AS rwa, CAST(cva_rwa AS DOUBLE) AS cva_rwa, CAST(ead AS DOUBLE) AS ead,
       CAST(collateral AS DOUBLE) AS collateral, CAST(pd AS DOUBLE) AS pd, CAST(lgd AS DOUBLE) AS lgd,
       CAST(cva_a AS DOUBLE) AS cva_a, CAST(cva_b AS DOUBLE) AS cva_b
FROM g
"""

PRIOR_ROLLUP = _with("OTC") + f"""
x AS (SELECT 1)
SELECT {_nbd('g.business_date')} AS business_date, g.business_date AS prior_date, counterparty, entity, asset_class,
       CAST(ead AS DOUBLE) AS prev_ead, CAST(rwa AS DOUBLE) AS prev_rwa, CAST(cva_rwa AS DOUBLE) AS prev_cva_rwa
FROM g, sw WHERE g.business_date >= sw.p
"""

ASSET_CLASS_EAD = _with("OTC") + """
x AS (SELECT 1)
SELECT business_date, asset_class, CAST(SUM(ead) AS DOUBLE) AS class_ead FROM sc GROUP BY business_date, asset_class
"""

PORTFOLIO_TOTALS = _with("OTC") + """
x AS (SELECT 1)
SELECT business_date, CAST(SUM(rwa) AS DOUBLE) AS sum_rwa, CAST(SUM(cva_rwa) AS DOUBLE) AS sum_cva_rwa,
       CAST(SUM(cva_a) AS DOUBLE) AS sum_cva_a, CAST(SUM(cva_b) AS DOUBLE) AS sum_cva_b
FROM sc GROUP BY business_date
"""

DIV_FACTOR = _with("OTC") + "x AS (SELECT 1) SELECT business_date, div_factor FROM f"
CDS_DIV_FACTOR = _with("CDS") + "x AS (SELECT 1) SELECT business_date, div_factor FROM f"

ADJUSTED_RWA_CAPITAL = _with("OTC") + """
x AS (SELECT 1)
SELECT g.business_date, counterparty, entity, asset_class, CAST(rwa AS DOUBLE) AS rwa,
       CAST(cva_rwa AS DOUBLE) AS cva_rwa, f.div_factor,
       CAST(rwa AS DOUBLE) + CAST(cva_rwa AS DOUBLE) * f.div_factor AS adjusted_rwa,
       (CAST(rwa AS DOUBLE) + CAST(cva_rwa AS DOUBLE) * f.div_factor) * (SELECT capital_ratio FROM sc_rule) AS capital
FROM g LEFT JOIN f ON f.business_date = g.business_date
"""

_CURRENT = """
cg AS (SELECT g.* FROM g, sw WHERE g.business_date >= sw.s),
"""

JOIN_PRIOR_COUNTERPARTY = _with("OTC") + _CURRENT + f"""
pg AS (SELECT {_nbd('g.business_date')} AS business_date, g.business_date AS prior_date, counterparty,
              asset_class AS prior_asset_class, ead AS prev_ead, rwa AS prev_rwa, cva_rwa AS prev_cva_rwa
       FROM g, sw WHERE g.business_date >= sw.p)
SELECT cg.business_date, cg.counterparty, cg.entity, cg.asset_class, CAST(cg.ead AS DOUBLE) AS ead,
       CAST(cg.rwa AS DOUBLE) AS rwa, CAST(cg.cva_rwa AS DOUBLE) AS cva_rwa, pg.prior_date, pg.prior_asset_class,
       CAST(pg.prev_ead AS DOUBLE) AS prev_ead, CAST(pg.prev_rwa AS DOUBLE) AS prev_rwa,
       CAST(pg.prev_cva_rwa AS DOUBLE) AS prev_cva_rwa
FROM cg LEFT JOIN pg ON pg.business_date = cg.business_date AND pg.counterparty = cg.counterparty
"""

JOIN_PRIOR_CLASS_TOTAL = _with("OTC") + _CURRENT + f"""
pc AS (SELECT {_nbd('sc.business_date')} AS business_date, sc.business_date AS prior_date, asset_class,
              SUM(ead) AS prev_class_ead
       FROM sc, sw WHERE sc.business_date >= sw.p GROUP BY sc.business_date, asset_class)
SELECT cg.business_date, cg.counterparty, cg.entity, cg.asset_class, pc.prior_date,
       CAST(pc.prev_class_ead AS DOUBLE) AS prev_class_ead
FROM cg LEFT JOIN pc ON pc.business_date = cg.business_date AND pc.asset_class = cg.asset_class
"""

JOIN_FACTOR = _with("OTC") + _CURRENT + """
x AS (SELECT 1)
SELECT cg.business_date, cg.counterparty, cg.entity, cg.asset_class, f.div_factor
FROM cg LEFT JOIN f ON f.business_date = cg.business_date
"""

JOIN_PRIOR_FACTOR = _with("OTC") + _CURRENT + f"""
pf AS (SELECT {_nbd('f.business_date')} AS business_date, f.business_date AS prior_date, f.div_factor AS prev_div_factor
       FROM f, sw WHERE f.business_date >= sw.p)
SELECT cg.business_date, cg.counterparty, cg.entity, cg.asset_class, pf.prior_date, pf.prev_div_factor
FROM cg LEFT JOIN pf ON pf.business_date = cg.business_date
"""

_PRIOR_PAIRS = _with("OTC") + _CURRENT + f"""
pg AS (SELECT {_nbd('g.business_date')} AS business_date, counterparty, asset_class AS prior_asset_class,
              ead AS prev_ead
       FROM g, sw WHERE g.business_date >= sw.p),
pc AS (SELECT {_nbd('sc.business_date')} AS business_date, asset_class, SUM(ead) AS prev_class_ead
       FROM sc, sw WHERE sc.business_date >= sw.p GROUP BY sc.business_date, asset_class),
jp AS (SELECT cg.business_date, cg.counterparty, cg.entity, cg.asset_class, cg.ead, pg.prior_asset_class, pg.prev_ead
       FROM cg LEFT JOIN pg ON pg.business_date = cg.business_date AND pg.counterparty = cg.counterparty)
"""

EAD_CHANGE_PCT = _PRIOR_PAIRS + f"""
SELECT business_date, counterparty, asset_class, prior_asset_class, CAST(ead AS DOUBLE) AS ead,
       CAST(prev_ead AS DOUBLE) AS prev_ead,
       CASE WHEN prev_ead IS NULL OR prev_ead = 0 THEN 0.0 ELSE {_pct('ead - prev_ead', 'prev_ead')} END
         AS ead_change_pct
FROM jp
"""

EAD_CLASS_CONTRIB_PCT = _PRIOR_PAIRS + f"""
SELECT jp.business_date, jp.counterparty, jp.asset_class, jp.prior_asset_class, CAST(jp.ead AS DOUBLE) AS ead,
       CAST(jp.prev_ead AS DOUBLE) AS prev_ead, CAST(pc.prev_class_ead AS DOUBLE) AS prev_class_ead,
       CASE WHEN jp.prev_ead IS NULL OR jp.prev_ead = 0 THEN 0.0
            WHEN pc.prev_class_ead IS NULL OR pc.prev_class_ead = 0 THEN NULL
            ELSE {_pct('jp.ead - jp.prev_ead', 'pc.prev_class_ead')} END AS ead_class_contrib_pct
FROM jp LEFT JOIN pc ON pc.business_date = jp.business_date AND pc.asset_class = jp.asset_class
"""

CAPITAL_DIFF = _with("OTC") + _CURRENT + f"""
pg AS (SELECT {_nbd('g.business_date')} AS business_date, counterparty, asset_class AS prev_asset_class,
              rwa AS prev_rwa, cva_rwa AS prev_cva_rwa
       FROM g, sw WHERE g.business_date >= sw.p),
pf AS (SELECT {_nbd('f.business_date')} AS business_date, f.div_factor AS prev_div_factor
       FROM f, sw WHERE f.business_date >= sw.p),
j AS (
  SELECT cg.business_date, cg.counterparty, cg.entity, cg.asset_class, pg.prev_asset_class,
         CAST(cg.rwa AS DOUBLE) + CAST(cg.cva_rwa AS DOUBLE) * f.div_factor AS adjusted_rwa,
         CAST(pg.prev_rwa AS DOUBLE) + CAST(pg.prev_cva_rwa AS DOUBLE) * pf.prev_div_factor AS prev_adjusted_rwa
  FROM cg LEFT JOIN f ON f.business_date = cg.business_date
  LEFT JOIN pg ON pg.business_date = cg.business_date AND pg.counterparty = cg.counterparty
  LEFT JOIN pf ON pf.business_date = cg.business_date
)
SELECT *, CASE WHEN prev_adjusted_rwa IS NULL OR prev_adjusted_rwa = 0 THEN 0.0
               ELSE adjusted_rwa - prev_adjusted_rwa END AS capital_diff
FROM j
"""

OTC_CAPITAL_MOVEMENT = _movement("OTC")
CDS_CAPITAL_MOVEMENT = _movement("CDS")
OTC_MOVEMENT_MATCHED_CLASS = _movement("OTC", match_class=True)
CDS_MOVEMENT_MATCHED_CLASS = _movement("CDS", match_class=True)
OTC_MOVEMENT_SCALED_DIFF = _movement("OTC", scaled=True)
OTC_MOVEMENT_LATE_PRIOR = _movement("OTC", window="late_prior")
OTC_MOVEMENT_ALL_WINDOWS = "\nUNION ALL\n".join(
    f"SELECT '{w}' AS window_name, * FROM ({_movement('OTC', window=w)}) m{i}"
    for i, w in enumerate(("standard", "late_prior", "default_prior", "october"))
)
OTC_CAPITAL_HISTORY = _history("OTC")
CDS_CAPITAL_HISTORY = _history("CDS")

TRANSACTION_DETAIL = """
SELECT CAST(timezone('UTC', snapshot_date) AS DATE) AS business_date, risk_type, counterparty, product, instrument,
       entity, source_system, market_value, exposure AS mark_to_market, debit_mtm, credit_mtm, collateral,
       collateral_type, facility_id AS deal_id
FROM ccr_trades
WHERE counterparty <> 'UNKNOWN'
  AND CAST(timezone('UTC', snapshot_date) AS DATE) >= (SELECT start_date FROM report_windows WHERE window_name = 'standard')
"""

def _extract(report: str, columns: str) -> str:
    return f"SELECT business_date, {columns} FROM ({report}) r"


EXTRACT_MTM = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, counterparty, mark_to_market")
EXTRACT_RWA = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, cva_rwa, rwa, counterparty")
EXTRACT_EAD = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, ead, ead_change_pct, ead_class_contrib_pct, counterparty")
EXTRACT_PD = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, pd")
EXTRACT_OTC_CAPITAL = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, counterparty, capital, capital_diff")
EXTRACT_LGD = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, lgd")
EXTRACT_COLLATERAL = _extract(OTC_CAPITAL_MOVEMENT, "asset_class, counterparty, collateral")
EXTRACT_OTC_HISTORY = _extract(OTC_CAPITAL_HISTORY, "asset_class, counterparty, capital")
EXTRACT_CDS_CAPITAL = _extract(CDS_CAPITAL_MOVEMENT, "asset_class, counterparty, capital, capital_diff")
EXTRACT_CDS_HISTORY = _extract(CDS_CAPITAL_HISTORY, "asset_class, counterparty, capital")
EXTRACT_SOURCE_SYSTEM = _extract(TRANSACTION_DETAIL, "source_system, counterparty")
