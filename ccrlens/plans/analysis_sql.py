"""Reference SQL of the validation analytics, for checking them in DuckDB."""

from __future__ import annotations

from ccrlens.plans.capital_sql import (
    CDS_CAPITAL_HISTORY,
    CDS_MOVEMENT_MATCHED_CLASS,
    EXTRACT_CDS_HISTORY,
    EXTRACT_OTC_HISTORY,
    EXTRACT_SOURCE_SYSTEM,
    OTC_CAPITAL_HISTORY,
    OTC_MOVEMENT_MATCHED_CLASS,
    _nbd,
    _pct,
    _with,
)


def _prior_days(scope: str) -> str:
    return _with(scope) + f"""
d AS (SELECT DISTINCT business_date FROM sc)
SELECT '{scope}' AS scope, c.business_date, COUNT(p.business_date) AS prior_days,
       MAX(p.business_date) AS latest_prior_day,
       CASE WHEN COUNT(p.business_date) = 0 THEN 'none' WHEN COUNT(p.business_date) = 1 THEN 'single'
            ELSE 'multiple' END AS status
FROM d c CROSS JOIN sw
LEFT JOIN d p ON {_nbd('p.business_date')} = c.business_date AND p.business_date >= sw.p
WHERE c.business_date >= sw.s
GROUP BY c.business_date
"""


MISSING_PRIOR_DAYS = f"SELECT * FROM ({_prior_days('OTC')})\nUNION ALL\nSELECT * FROM ({_prior_days('CDS')})"

_CP_DAYS = _with("OTC") + f"""
cur AS (SELECT business_date, counterparty, SUM(ead) AS ead FROM sc, sw WHERE business_date >= sw.s
        GROUP BY business_date, counterparty),
pri AS (SELECT {_nbd('business_date')} AS business_date, counterparty, SUM(ead) AS prev_ead
        FROM sc, sw WHERE business_date >= sw.p GROUP BY 1, counterparty)
"""

DEPARTED_COUNTERPARTIES = _CP_DAYS + """
SELECT p.business_date, p.counterparty, CAST(p.prev_ead AS DOUBLE) AS prev_ead
FROM pri p
WHERE p.business_date IN (SELECT business_date FROM cur)
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.business_date = p.business_date AND c.counterparty = p.counterparty)
"""

NEW_COUNTERPARTIES = _CP_DAYS + """
SELECT c.business_date, c.counterparty, CAST(c.ead AS DOUBLE) AS ead
FROM cur c
WHERE c.business_date IN (SELECT business_date FROM pri)
  AND NOT EXISTS (SELECT 1 FROM pri p WHERE p.business_date = c.business_date AND p.counterparty = c.counterparty)
"""

CLASS_CONTRIBUTION_GAP = _with("OTC") + f"""
ce AS (SELECT business_date, asset_class, SUM(ead) AS class_ead FROM sc GROUP BY business_date, asset_class),
pe AS (SELECT {_nbd('business_date')} AS business_date, asset_class, SUM(class_ead) AS prev_class_ead
       FROM ce, sw WHERE business_date >= sw.p GROUP BY 1, asset_class),
cs AS (SELECT business_date, asset_class, SUM(ead_class_contrib_pct) AS contrib_sum
       FROM ({OTC_MOVEMENT_MATCHED_CLASS}) m GROUP BY business_date, asset_class),
r AS (
  SELECT ce.business_date, ce.asset_class, ce.class_ead, pe.prev_class_ead,
         CASE WHEN pe.prev_class_ead IS NULL OR pe.prev_class_ead = 0 THEN NULL
              ELSE {_pct('ce.class_ead - pe.prev_class_ead', 'pe.prev_class_ead')} END AS class_change_pct,
         cs.contrib_sum
  FROM ce CROSS JOIN sw
  LEFT JOIN pe ON pe.business_date = ce.business_date AND pe.asset_class = ce.asset_class
  LEFT JOIN cs ON cs.business_date = ce.business_date AND cs.asset_class = ce.asset_class
  WHERE ce.business_date >= sw.s AND ce.asset_class IS NOT NULL
)
SELECT business_date, asset_class, CAST(class_ead AS DOUBLE) AS class_ead,
       CAST(prev_class_ead AS DOUBLE) AS prev_class_ead, class_change_pct, contrib_sum,
       class_change_pct - contrib_sum AS gap
FROM r
"""

CAPITAL_MOVEMENT_BY_CLASS = f"""
SELECT business_date, asset_class, SUM(capital) AS capital, SUM(capital_diff) AS capital_diff, COUNT(*) AS rows
FROM ({OTC_MOVEMENT_MATCHED_CLASS}) m GROUP BY business_date, asset_class
"""

CDS_CAPITAL_BY_CLASS = f"""
SELECT business_date, asset_class, SUM(capital) AS capital, SUM(capital_diff) AS capital_diff,
       COUNT(DISTINCT counterparty) AS counterparties
FROM ({CDS_MOVEMENT_MATCHED_CLASS}) m GROUP BY business_date, asset_class
"""

COUNTERPARTY_PRESENCE = _with("OTC") + """
d AS (SELECT DISTINCT business_date FROM sc),
c AS (SELECT counterparty, MIN(business_date) AS first_business_date, MAX(business_date) AS last_business_date,
             COUNT(DISTINCT business_date) AS days_present, COUNT(*) AS rows
      FROM sc GROUP BY counterparty)
SELECT c.counterparty, c.first_business_date, c.last_business_date, c.days_present,
       (SELECT COUNT(*) FROM d WHERE d.business_date BETWEEN c.first_business_date AND c.last_business_date)
         AS span_days,
       (SELECT COUNT(*) FROM d WHERE d.business_date BETWEEN c.first_business_date AND c.last_business_date)
         - c.days_present AS days_missing,
       c.rows
FROM c
"""

FACTOR_CHANGE = _with("OTC") + """
x AS (SELECT 1)
SELECT business_date, div_factor,
       LAG(business_date) OVER (ORDER BY business_date) AS prev_business_date,
       LAG(div_factor) OVER (ORDER BY business_date) AS prev_div_factor,
       div_factor - LAG(div_factor) OVER (ORDER BY business_date) AS change
FROM f
"""

TOP_COUNTERPARTIES_BY_CAPITAL = f"""
SELECT business_date, CAST(rank AS INTEGER) AS rank, counterparty, capital FROM (
  SELECT business_date, counterparty, capital,
         ROW_NUMBER() OVER (PARTITION BY business_date ORDER BY capital DESC, counterparty ASC) AS rank
  FROM (SELECT business_date, counterparty, SUM(capital) AS capital FROM ({OTC_CAPITAL_HISTORY}) h
        GROUP BY business_date, counterparty HAVING SUM(capital) IS NOT NULL) s
) r WHERE rank <= 10
"""

CAPITAL_TREND = f"""
SELECT business_date, SUM(capital) AS total_capital, COUNT(*) AS groups FROM ({EXTRACT_OTC_HISTORY}) x
GROUP BY business_date
"""

CAPITAL_TREND_BY_CLASS = f"""
SELECT business_date, asset_class, SUM(capital) AS total_capital FROM ({EXTRACT_OTC_HISTORY}) x
GROUP BY business_date, asset_class
"""

CDS_CAPITAL_TREND = f"""
SELECT business_date, SUM(capital) AS total_capital, COUNT(*) AS groups FROM ({EXTRACT_CDS_HISTORY}) x
GROUP BY business_date
"""

SCOPE_CAPITAL_BY_DAY = f"""
WITH o AS (SELECT business_date, SUM(capital) AS otc_capital FROM ({OTC_CAPITAL_HISTORY}) h GROUP BY business_date),
c AS (SELECT business_date, SUM(capital) AS cds_capital FROM ({CDS_CAPITAL_HISTORY}) h GROUP BY business_date)
SELECT COALESCE(o.business_date, c.business_date) AS business_date, o.otc_capital, c.cds_capital,
       CASE WHEN o.otc_capital IS NULL AND c.cds_capital IS NULL THEN NULL
            ELSE COALESCE(o.otc_capital, 0) + COALESCE(c.cds_capital, 0) END AS total_capital
FROM o FULL OUTER JOIN c ON o.business_date = c.business_date
"""

PIVOT_CAPITAL_BY_CLASS = f"""
SELECT business_date, counterparty,
       SUM(CASE WHEN asset_class = 'IR' THEN capital END) AS ir,
       SUM(CASE WHEN asset_class = 'FX' THEN capital END) AS fx,
       SUM(CASE WHEN asset_class = 'CREDIT' THEN capital END) AS credit,
       SUM(CASE WHEN asset_class = 'EQUITY' THEN capital END) AS equity,
       SUM(CASE WHEN asset_class = 'COMMODITY' THEN capital END) AS commodity,
       SUM(capital) AS total
FROM ({EXTRACT_OTC_HISTORY}) x GROUP BY business_date, counterparty
"""

PIVOT_SOURCE_COUNTS = f"""
SELECT business_date, source_system, COUNT(*) AS rows, COUNT(DISTINCT counterparty) AS counterparties
FROM ({EXTRACT_SOURCE_SYSTEM}) x GROUP BY business_date, source_system
"""
