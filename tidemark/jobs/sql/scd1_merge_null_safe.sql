-- Type 1 upsert of the latest staged row per key into the current table.
WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1),
matched AS (
  SELECT c.customer_id,
    CASE WHEN s.customer_id IS NOT NULL AND (c.first_name IS DISTINCT FROM s.first_name OR c.last_name IS DISTINCT FROM s.last_name OR c.email IS DISTINCT FROM s.email OR c.street IS DISTINCT FROM s.street OR c.city IS DISTINCT FROM s.city OR c.state IS DISTINCT FROM s.state OR c.country IS DISTINCT FROM s.country) THEN 1 ELSE 0 END AS chg,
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
