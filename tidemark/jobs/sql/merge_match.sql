-- Outer pairing of the latest staged row per key with current rows.
WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(c.customer_id, s.customer_id) AS customer_id,
  CASE WHEN c.customer_id IS NOT NULL AND s.customer_id IS NOT NULL THEN 'both'
       WHEN s.customer_id IS NULL THEN 'target' ELSE 'source' END AS side,
  c.update_timestamp AS target_update_timestamp, s.file_path AS source_file_path
FROM (SELECT *, 1 AS present FROM customer_current) c
FULL OUTER JOIN src s ON c.customer_id = s.customer_id
