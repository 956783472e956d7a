-- Purchases joined to the version valid at purchase time.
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
  FROM judged WHERE has_a = 1 AND NOT same),
feed AS (SELECT * FROM net), ins AS (
  SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp AS start_time,
    coalesce((SELECT min(f2.update_timestamp) FROM feed f2
      WHERE f2.customer_id = f.customer_id AND f2.change_action = 'INSERT' AND NOT f2.is_update
        AND f2.update_timestamp > f.update_timestamp), TIMESTAMP '9999-12-31 00:00:00') AS end_time,
    NOT EXISTS (SELECT 1 FROM feed f2
      WHERE f2.customer_id = f.customer_id AND f2.change_action = 'INSERT' AND NOT f2.is_update
        AND f2.update_timestamp > f.update_timestamp) AS is_current,
    'I' AS dml_type
  FROM feed f WHERE change_action = 'INSERT' AND NOT is_update), opn AS (SELECT * FROM customer_history WHERE is_current),
news AS (
  SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM opn o WHERE o.customer_id = f.customer_id AND o.start_time >= f.update_timestamp)
    THEN TIMESTAMP '2024-06-01 00:00:00' ELSE f.update_timestamp END AS s
  FROM feed f WHERE change_action = 'INSERT' AND is_update),
upd AS (
  SELECT customer_id, first_name, last_name, email, street, city, state, country, s AS start_time, TIMESTAMP '9999-12-31 00:00:00' AS end_time, true AS is_current, 'I' AS dml_type FROM news
  UNION
  SELECT o.customer_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, o.start_time,
    (SELECT min(n.s) FROM news n WHERE n.customer_id = o.customer_id), false, 'U'
  FROM opn o WHERE o.customer_id IN (SELECT customer_id FROM feed WHERE change_action = 'DELETE' AND is_update)), dels AS (
  SELECT o.customer_id, NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name, NULL::VARCHAR AS email,
    NULL::VARCHAR AS street, NULL::VARCHAR AS city, NULL::VARCHAR AS state, NULL::VARCHAR AS country, o.start_time,
    coalesce((SELECT min(f2.update_timestamp) FROM feed f2 WHERE f2.customer_id = o.customer_id
      AND f2.change_action = 'INSERT' AND NOT f2.is_update), TIMESTAMP '2024-06-01 00:00:00') AS end_time,
    NULL::BOOLEAN AS is_current, 'D' AS dml_type
  FROM customer_history o JOIN feed f ON o.customer_id = f.customer_id
  WHERE o.is_current AND f.change_action = 'DELETE' AND NOT f.is_update),
cs AS (SELECT * FROM ins UNION SELECT * FROM upd UNION SELECT * FROM dels), closes AS (
  SELECT customer_id, start_time, min(end_time) AS close_end FROM cs
  WHERE dml_type IN ('U', 'D') AND customer_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL),
newhist AS (
  SELECT h.customer_id, h.first_name, h.last_name, h.email, h.street, h.city, h.state, h.country, h.start_time,
    CASE WHEN c.customer_id IS NOT NULL THEN c.close_end ELSE h.end_time END AS end_time,
    CASE WHEN c.customer_id IS NOT NULL THEN false ELSE h.is_current END AS is_current
  FROM customer_history h LEFT JOIN closes c ON h.customer_id = c.customer_id AND h.start_time = c.start_time
  UNION ALL
  SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time, is_current FROM cs i WHERE dml_type = 'I' AND NOT EXISTS (
    SELECT 1 FROM customer_history h WHERE h.customer_id = i.customer_id AND h.start_time = i.start_time))
SELECT p.purchase_id, p.customer_id, p.purchased_at, p.amount, h.start_time AS version_start, h.city, h.country
FROM purchases p LEFT JOIN newhist h ON p.customer_id = h.customer_id
  AND h.start_time <= p.purchased_at AND p.purchased_at < h.end_time
