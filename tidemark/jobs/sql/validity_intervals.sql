-- Logged new images chained into validity intervals.
WITH rows AS (
  SELECT DISTINCT commit_seq, commit_ts, customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, change_action, is_update FROM customer_changes WHERE change_action = 'INSERT' AND customer_id IS NOT NULL),
nx AS (
  SELECT r.*, (SELECT min(r2.update_timestamp) FROM rows r2
    WHERE r2.customer_id = r.customer_id AND r2.update_timestamp > r.update_timestamp) AS nxt FROM rows r)
SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp AS start_time, coalesce(nxt, TIMESTAMP '9999-12-31 00:00:00') AS end_time, nxt IS NULL AS is_current
FROM nx
