"""Reference SQL of the jobs that explain the reports, for DuckDB."""

DAILY_RUN_MANIFEST_AUDIT = """
WITH names AS (
  SELECT unnest(['source_system', 'mtm', 'rwa', 'ead', 'pd', 'otc_capital', 'lgd', 'collateral', 'otc_history',
                 'cds_capital', 'cds_history', 'movement_csv_export']) AS output_name
), folders AS (
  SELECT run_folder, arg_max(input_mark, entry_id) AS mark FROM ccr_run_log GROUP BY run_folder
), last AS (
  SELECT * FROM ccr_run_log
  QUALIFY row_number() OVER (PARTITION BY run_folder, output_name ORDER BY entry_id DESC) = 1
)
SELECT run_folder, output_name,
       CASE WHEN state = 'FINISHED' AND input_mark = mark THEN 'finished' ELSE 'missing' END AS status,
       CASE WHEN state = 'FINISHED' AND input_mark = mark THEN rows END AS rows
FROM folders CROSS JOIN names LEFT JOIN last USING (run_folder, output_name)
"""

FACILITY_PERIODS = """
WITH held AS (
  SELECT facility_id, CAST(timezone('UTC', snapshot_date) AS DATE) AS business_date, SUM(exposure) AS exposure
  FROM ccr_trades
  WHERE facility_id IS NOT NULL AND isodow(CAST(timezone('UTC', snapshot_date) AS DATE)) < 6
  GROUP BY ALL
), numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY business_date) AS day FROM held
), runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY facility_id ORDER BY day) AS run FROM numbered
), periods AS (
  SELECT facility_id, MIN(business_date) AS first_business_date, MAX(business_date) AS last_business_date,
         COUNT(*) AS days, MIN(day) AS first, MAX(day) AS last, arg_max_null(exposure, day) AS exposure
  FROM runs GROUP BY facility_id, run
)
SELECT facility_id, first_business_date, last_business_date, days,
       lead(first_business_date) OVER w AS next_business_date, lead(first) OVER w - last - 1 AS missed_days,
       CAST(exposure AS DOUBLE) AS last_exposure, last = (SELECT MAX(day) FROM numbered) AS is_open
FROM periods WINDOW w AS (PARTITION BY facility_id ORDER BY first)
"""
