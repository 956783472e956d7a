-- Merge with ordered clauses: delete, update, conditional insert.
WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1),
m AS (
  SELECT c.*, s.customer_id AS s_id, s.first_name AS s_first_name, s.last_name AS s_last_name, s.email AS s_email, s.street AS s_street, s.city AS s_city, s.state AS s_state, s.country AS s_country,
    CASE WHEN s.customer_id IS NOT NULL AND s.email IS NULL THEN 'delete'
         WHEN s.customer_id IS NOT NULL AND (coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false)) THEN 'update'
         ELSE 'keep' END AS act
  FROM customer_current c LEFT JOIN src s ON c.customer_id = s.customer_id)
SELECT customer_id, CASE WHEN act = 'update' THEN s_first_name ELSE first_name END AS first_name, CASE WHEN act = 'update' THEN s_last_name ELSE last_name END AS last_name, CASE WHEN act = 'update' THEN s_email ELSE email END AS email, CASE WHEN act = 'update' THEN s_street ELSE street END AS street, CASE WHEN act = 'update' THEN s_city ELSE city END AS city, CASE WHEN act = 'update' THEN s_state ELSE state END AS state, CASE WHEN act = 'update' THEN s_country ELSE country END AS country,
  CASE WHEN act = 'update' THEN TIMESTAMP '2024-06-01 00:00:00' ELSE update_timestamp END AS update_timestamp
FROM m WHERE act <> 'delete'
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, TIMESTAMP '2024-06-01 00:00:00' FROM src s
WHERE country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_current c WHERE c.customer_id = s.customer_id)
