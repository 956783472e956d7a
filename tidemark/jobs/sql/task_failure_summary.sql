-- Daily run outcomes per task.
SELECT task_name, CAST(scheduled_time AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded, count(*) FILTER (WHERE state = 'FAILED') AS failed,
  count(*) FILTER (WHERE state = 'SKIPPED') AS skipped, count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE state = 'FAILED') / count(*) AS failure_rate,
  arg_max(error_message, (scheduled_time, run_id)) FILTER (WHERE state = 'FAILED') AS last_error
FROM task_runs GROUP BY 1, 2
