-- Gaps longer than 30 minutes between neighbouring run times.
WITH t AS (SELECT DISTINCT task_name, scheduled_time FROM task_runs WHERE scheduled_time IS NOT NULL),
n AS (SELECT task_name, scheduled_time AS gap_start, lead(scheduled_time) OVER (PARTITION BY task_name ORDER BY scheduled_time) AS gap_end FROM t)
SELECT task_name, gap_start, gap_end, CAST(trunc(date_diff('microsecond', gap_start, gap_end) / 1000000) AS BIGINT) AS gap_seconds
FROM n WHERE gap_end IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) > 1800 * 1000000
