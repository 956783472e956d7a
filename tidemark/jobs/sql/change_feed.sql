-- Multiset difference between the current table and its Type 1 merge.
WITH after AS (WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1),
matched AS (
  SELECT c.customer_id,
    CASE WHEN s.customer_id IS NOT NULL AND (coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false)) THEN 1 ELSE 0 END AS chg,
    c.first_name AS t_first_name, s.first_name AS s_first_name, c.last_name AS t_last_name, s.last_name AS s_last_name, c.email AS t_email, s.email AS s_email, c.street AS t_street, s.street AS s_street, c.city AS t_city, s.city AS s_city, c.state AS t_state, s.state AS s_state, c.country AS t_country, s.country AS s_country, c.update_timestamp
  FROM customer_current c LEFT JOIN src s ON c.customer_id = s.customer_id)
SELECT customer_id, CASE WHEN chg = 1 THEN s_first_name ELSE t_first_name END AS first_name, CASE WHEN chg = 1 THEN s_last_name ELSE t_last_name END AS last_name, CASE WHEN chg = 1 THEN s_email ELSE t_email END AS email, CASE WHEN chg = 1 THEN s_street ELSE t_street END AS street, CASE WHEN chg = 1 THEN s_city ELSE t_city END AS city, CASE WHEN chg = 1 THEN s_state ELSE t_state END AS state, CASE WHEN chg = 1 THEN s_country ELSE t_country END AS country,
  CASE WHEN chg = 1 THEN TIMESTAMP '2024-06-01 00:00:00' ELSE update_timestamp END AS update_timestamp
FROM matched
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, TIMESTAMP '2024-06-01 00:00:00' FROM src s
WHERE NOT EXISTS (SELECT 1 FROM customer_current c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, TIMESTAMP '2024-06-01 00:00:00' FROM customer_raw WHERE customer_id IS NULL
),
b AS (SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, count(*) AS n FROM customer_current GROUP BY ALL),
a AS (SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, count(*) AS n FROM after GROUP BY ALL),
d AS (
  SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
    coalesce(b.first_name, a.first_name) AS first_name, coalesce(b.last_name, a.last_name) AS last_name, coalesce(b.email, a.email) AS email, coalesce(b.street, a.street) AS street, coalesce(b.city, a.city) AS city, coalesce(b.state, a.state) AS state, coalesce(b.country, a.country) AS country, coalesce(b.update_timestamp, a.update_timestamp) AS update_timestamp,
    coalesce(a.n, 0) - coalesce(b.n, 0) AS delta
  FROM b FULL OUTER JOIN a ON b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.first_name IS NOT DISTINCT FROM a.first_name AND b.last_name IS NOT DISTINCT FROM a.last_name AND b.email IS NOT DISTINCT FROM a.email AND b.street IS NOT DISTINCT FROM a.street AND b.city IS NOT DISTINCT FROM a.city AND b.state IS NOT DISTINCT FROM a.state AND b.country IS NOT DISTINCT FROM a.country AND b.update_timestamp IS NOT DISTINCT FROM a.update_timestamp),
rows AS (
  SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, CASE WHEN delta > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action
  FROM d, range(abs(delta)) WHERE delta <> 0),
flags AS (
  SELECT customer_id, bool_or(change_action = 'DELETE') AND bool_or(change_action = 'INSERT') AS upd
  FROM rows WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.*, coalesce(f.upd, false) AS is_update FROM rows r LEFT JOIN flags f ON r.customer_id = f.customer_id
