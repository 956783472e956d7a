-- Type 3 merge on city.
WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT c.customer_id,
  CASE WHEN coalesce(c.city <> s.city, false) THEN s.city ELSE c.city END AS current_city,
  CASE WHEN coalesce(c.city <> s.city, false) THEN c.city ELSE NULL END AS old_city,
  CASE WHEN coalesce(c.city <> s.city, false) THEN TIMESTAMP '2024-06-01 00:00:00' ELSE c.update_timestamp END AS update_timestamp
FROM customer_current c LEFT JOIN src s ON c.customer_id = s.customer_id
UNION ALL
SELECT customer_id, city, NULL, TIMESTAMP '2024-06-01 00:00:00' FROM src s
WHERE NOT EXISTS (SELECT 1 FROM customer_current c WHERE c.customer_id = s.customer_id)
