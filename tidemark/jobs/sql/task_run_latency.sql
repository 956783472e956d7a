-- Start delay and duration per task.
SELECT task_name, count(query_start_time) AS started_runs,
  avg(date_diff('microsecond', scheduled_time, query_start_time) / 1e6) AS avg_start_delay_s,
  max(date_diff('microsecond', scheduled_time, query_start_time) / 1e6) AS max_start_delay_s,
  count(*) FILTER (WHERE date_diff('microsecond', scheduled_time, query_start_time) / 1e6 > 60) AS late_starts,
  count(*) FILTER (WHERE query_start_time IS NOT NULL AND completed_time IS NOT NULL) AS finished_runs,
  avg(date_diff('microsecond', query_start_time, completed_time) / 1e6) AS avg_duration_s
FROM task_runs GROUP BY task_name
