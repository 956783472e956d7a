-- Row counts of the workload tables.
SELECT 'customer_raw' AS table_name, count(*) AS rows FROM customer_raw
UNION ALL
SELECT 'raw_lines' AS table_name, count(*) AS rows FROM raw_lines
UNION ALL
SELECT 'landing_files' AS table_name, count(*) AS rows FROM landing_files
UNION ALL
SELECT 'customer_current' AS table_name, count(*) AS rows FROM customer_current
UNION ALL
SELECT 'customer_history' AS table_name, count(*) AS rows FROM customer_history
UNION ALL
SELECT 'customer_changes' AS table_name, count(*) AS rows FROM customer_changes
UNION ALL
SELECT 'purchases' AS table_name, count(*) AS rows FROM purchases
UNION ALL
SELECT 'task_runs' AS table_name, count(*) AS rows FROM task_runs
