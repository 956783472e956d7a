-- The run log, newest first.
SELECT run_id, task_name, state, scheduled_time FROM task_runs ORDER BY scheduled_time DESC, run_id DESC
