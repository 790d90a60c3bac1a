"""Reference SQL of the jobs that trace OTC capital, for DuckDB; each figure is computed the long way."""

from __future__ import annotations

from ccrlens.plans.capital_sql import OTC_CAPITAL_HISTORY, TRANSACTION_DETAIL, _with

CAPITAL_RESTATEMENT_LOG = _with("OTC") + """
loaded AS (SELECT sc.*, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_on FROM sc, sw WHERE business_date >= sw.h),
dates AS (SELECT DISTINCT business_date, loaded_on AS known_date FROM loaded),
known AS (SELECT d.known_date, l.* FROM dates d JOIN loaded l ON l.business_date = d.business_date AND loaded_on <= known_date),
totals AS (
  SELECT business_date, known_date, COUNT(*) FILTER (WHERE loaded_on = known_date) AS new_rows,
         CAST(SUM(cva_a) AS DOUBLE) AS a, CAST(SUM(cva_b) AS DOUBLE) AS b, CAST(SUM(cva_rwa) AS DOUBLE) AS c
  FROM known GROUP BY ALL
),
known_groups AS (
  SELECT business_date, known_date, counterparty, entity, asset_class,
         CAST(SUM(rwa) AS DOUBLE) AS rwa, CAST(SUM(cva_rwa) AS DOUBLE) AS cva_rwa
  FROM known GROUP BY ALL
),
figures AS (
  SELECT business_date, known_date, ANY_VALUE(new_rows) AS new_rows,
         SUM(r.capital_ratio * (rwa + cva_rwa * CASE WHEN c <> 0 AND a * a + b * r.cva_b_scale >= 0
             THEN r.rwa_multiplier * r.quantile * sqrt(a * a + b * r.cva_b_scale) / c END)) AS capital
  FROM known_groups JOIN totals USING (business_date, known_date), sc_rule r
  GROUP BY business_date, known_date
)
SELECT business_date, known_date, new_rows, capital, lag(capital) OVER d AS prev_capital,
       capital - lag(capital) OVER d AS change, lead(known_date) OVER d IS NULL AS is_latest
FROM figures WINDOW d AS (PARTITION BY business_date ORDER BY known_date)
"""

CAPITAL_BY_SOURCE_SYSTEM = f"""
WITH own AS (
  SELECT business_date, counterparty, SUM(capital) AS capital FROM ({OTC_CAPITAL_HISTORY})
  WHERE business_date >= (SELECT start_date FROM report_windows WHERE window_name = 'standard')
  GROUP BY ALL HAVING SUM(capital) IS NOT NULL
), trades AS (
  SELECT t.*, SUM(mark_to_market) OVER (PARTITION BY business_date, counterparty) AS whole
  FROM ({TRANSACTION_DETAIL}) t JOIN scope_rules r ON r.scope = 'OTC' AND t.entity = r.entity AND t.risk_type = r.risk_type
  WHERE mark_to_market > 0
)
SELECT o.business_date, whole IS NOT NULL AS matched, source_system, product,
       SUM(capital * coalesce(CAST(mark_to_market AS DOUBLE) / CAST(whole AS DOUBLE), 1)) AS capital,
       COUNT(whole) AS trades, COUNT(DISTINCT o.counterparty) AS counterparties
FROM own o LEFT JOIN trades t ON t.business_date = o.business_date AND t.counterparty = o.counterparty
GROUP BY ALL
"""

COUNTERPARTY_CAPITAL_CONCENTRATION = f"""
WITH own AS (
  SELECT business_date, counterparty, SUM(capital) AS capital FROM ({OTC_CAPITAL_HISTORY})
  WHERE isodow(business_date) < 6 GROUP BY ALL HAVING SUM(capital) IS NOT NULL
), shares AS (
  SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY capital DESC, counterparty) AS rank,
         capital / nullif(SUM(capital) OVER (PARTITION BY business_date), 0) AS share
  FROM own
), tops AS (
  SELECT *, SUM(share) OVER (PARTITION BY business_date ORDER BY rank) AS top_share FROM shares
), days AS (
  SELECT business_date, lag(business_date) OVER (ORDER BY business_date) AS p, SUM(share * share) AS concentration_index,
         lag(MAX(rank)) OVER (ORDER BY business_date) AS last_rank, lag(SUM(share)) OVER (ORDER BY business_date) AS last_share
  FROM tops GROUP BY business_date
)
SELECT t.business_date, CAST(t.rank AS INTEGER) AS rank, t.counterparty, t.capital, t.share, t.top_share, concentration_index,
       round(CASE WHEN last_share IS NOT NULL THEN t.share - coalesce(b.share, 0) END, 9) AS share_change,
       round(t.top_share - r.top_share, 9) AS top_share_change
FROM tops t JOIN days d USING (business_date)
LEFT JOIN tops b ON b.business_date = p AND b.counterparty = t.counterparty
LEFT JOIN tops r ON r.business_date = p AND r.rank = least(t.rank, last_rank)
"""
