-- Scheduled runs, newest first.
SELECT CAST(trunc(date_diff('microsecond', TIMESTAMP '2024-06-01 00:00:00', scheduled_time) / 1000000) AS BIGINT) AS next_run,
  scheduled_time, TIMESTAMP '2024-06-01 00:00:00' AS current_time, task_name AS name, state
FROM task_runs WHERE state = 'SCHEDULED' ORDER BY scheduled_time DESC, name
