-- Daily change counts by commit date.
WITH log AS (SELECT DISTINCT commit_seq, commit_ts, customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, change_action, is_update FROM customer_changes)
SELECT CAST(commit_ts AS DATE) AS day,
  CAST(count(*) FILTER (WHERE change_action = 'INSERT' AND NOT is_update) AS BIGINT) AS inserts,
  CAST(count(*) FILTER (WHERE change_action = 'INSERT' AND is_update) AS BIGINT) AS updates,
  CAST(count(*) FILTER (WHERE change_action = 'DELETE' AND NOT is_update) AS BIGINT) AS deletes,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM log GROUP BY 1
