-- Change flags of matched staged keys.
WITH src AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id
      ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC, file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT c.customer_id, c.update_timestamp AS target_update_timestamp,
  (coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false)) AS changed,
  (c.first_name IS DISTINCT FROM s.first_name OR c.last_name IS DISTINCT FROM s.last_name OR c.email IS DISTINCT FROM s.email OR c.street IS DISTINCT FROM s.street OR c.city IS DISTINCT FROM s.city OR c.state IS DISTINCT FROM s.state OR c.country IS DISTINCT FROM s.country) AS changed_null_safe,
  list_filter([CASE WHEN c.first_name IS DISTINCT FROM s.first_name THEN 'first_name' END, CASE WHEN c.last_name IS DISTINCT FROM s.last_name THEN 'last_name' END, CASE WHEN c.email IS DISTINCT FROM s.email THEN 'email' END, CASE WHEN c.street IS DISTINCT FROM s.street THEN 'street' END, CASE WHEN c.city IS DISTINCT FROM s.city THEN 'city' END, CASE WHEN c.state IS DISTINCT FROM s.state THEN 'state' END, CASE WHEN c.country IS DISTINCT FROM s.country THEN 'country' END], lambda x: x IS NOT NULL) AS changed_columns
FROM customer_current c JOIN src s ON c.customer_id = s.customer_id
