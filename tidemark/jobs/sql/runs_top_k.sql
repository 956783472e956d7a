-- Ten most recent runs per task.
SELECT * FROM (SELECT run_id, task_name, state, scheduled_time,
  CAST(row_number() OVER (PARTITION BY task_name ORDER BY scheduled_time DESC, run_id DESC) AS INTEGER) AS recency
  FROM task_runs) WHERE recency <= 10
