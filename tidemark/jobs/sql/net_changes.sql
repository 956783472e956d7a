-- Net effect per row life of the change log.
WITH log AS (SELECT DISTINCT commit_seq, commit_ts, customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, change_action, is_update FROM customer_changes),
ordered AS (
  SELECT *, sum(CASE WHEN change_action = 'INSERT' AND NOT is_update THEN 1 ELSE 0 END) OVER (
      PARTITION BY customer_id ORDER BY commit_seq, CASE WHEN change_action = 'DELETE' THEN 0 ELSE 1 END, is_update, update_timestamp
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life,
    row_number() OVER (PARTITION BY customer_id ORDER BY commit_seq, CASE WHEN change_action = 'DELETE' THEN 0 ELSE 1 END, is_update, update_timestamp) AS pos
  FROM log WHERE customer_id IS NOT NULL),
ends AS (
  SELECT customer_id, life, min(pos) AS first_pos, max(pos) AS last_pos FROM ordered GROUP BY ALL),
lives AS (
  SELECT e.customer_id, e.life,
    CASE WHEN f.change_action = 'DELETE' THEN 1 ELSE 0 END AS has_b,
    CASE WHEN l.change_action = 'INSERT' THEN 1 ELSE 0 END AS has_a,
    f.first_name AS b_first_name, l.first_name AS a_first_name, f.last_name AS b_last_name, l.last_name AS a_last_name, f.email AS b_email, l.email AS a_email, f.street AS b_street, l.street AS a_street, f.city AS b_city, l.city AS a_city, f.state AS b_state, l.state AS a_state, f.country AS b_country, l.country AS a_country, f.update_timestamp AS b_update_timestamp, l.update_timestamp AS a_update_timestamp
  FROM ends e JOIN ordered f ON f.customer_id = e.customer_id AND f.pos = e.first_pos
  JOIN ordered l ON l.customer_id = e.customer_id AND l.pos = e.last_pos),
judged AS (
  SELECT *, (has_b = 1 AND has_a = 1 AND b_first_name IS NOT DISTINCT FROM a_first_name AND b_last_name IS NOT DISTINCT FROM a_last_name AND b_email IS NOT DISTINCT FROM a_email AND b_street IS NOT DISTINCT FROM a_street AND b_city IS NOT DISTINCT FROM a_city AND b_state IS NOT DISTINCT FROM a_state AND b_country IS NOT DISTINCT FROM a_country AND b_update_timestamp IS NOT DISTINCT FROM a_update_timestamp) AS same
  FROM lives),
net AS (
  SELECT customer_id, b_first_name AS first_name, b_last_name AS last_name, b_email AS email, b_street AS street, b_city AS city, b_state AS state, b_country AS country, b_update_timestamp AS update_timestamp, 'DELETE' AS change_action, (has_a = 1) AS is_update
  FROM judged WHERE has_b = 1 AND NOT same
  UNION ALL
  SELECT customer_id, a_first_name AS first_name, a_last_name AS last_name, a_email AS email, a_street AS street, a_city AS city, a_state AS state, a_country AS country, a_update_timestamp AS update_timestamp, 'INSERT', (has_b = 1)
  FROM judged WHERE has_a = 1 AND NOT same)
SELECT * FROM net
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, change_action, is_update FROM log WHERE customer_id IS NULL
