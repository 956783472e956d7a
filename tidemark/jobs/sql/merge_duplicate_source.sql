-- Latest staged row per key with the number of staged rows of the key.
WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT s.customer_id, s.first_name, s.last_name, s.email, s.street, s.city, s.state, s.country, s.file_path, s.file_row,
  (SELECT count(*) FROM customer_raw r WHERE r.customer_id = s.customer_id) AS rows_for_key
FROM src s
