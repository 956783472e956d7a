-- Type 1 merge of the newest file as a full snapshot, deleting absent keys.
WITH newest AS (
  SELECT file_path FROM customer_raw
  ORDER BY regexp_extract(file_path, 'customer_([0-9]{14})', 1) DESC, file_path DESC LIMIT 1),
snap AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id ORDER BY file_row DESC) AS rn
    FROM customer_raw r WHERE customer_id IS NOT NULL AND file_path = (SELECT file_path FROM newest))
  WHERE rn = 1)
SELECT c.customer_id,
  CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.first_name ELSE c.first_name END AS first_name, CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.last_name ELSE c.last_name END AS last_name, CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.email ELSE c.email END AS email, CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.street ELSE c.street END AS street, CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.city ELSE c.city END AS city, CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.state ELSE c.state END AS state, CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN s.country ELSE c.country END AS country,
  CASE WHEN coalesce(c.first_name <> s.first_name, false) OR coalesce(c.last_name <> s.last_name, false) OR coalesce(c.email <> s.email, false) OR coalesce(c.street <> s.street, false) OR coalesce(c.city <> s.city, false) OR coalesce(c.state <> s.state, false) OR coalesce(c.country <> s.country, false) THEN TIMESTAMP '2024-06-01 00:00:00' ELSE c.update_timestamp END AS update_timestamp
FROM customer_current c JOIN snap s ON c.customer_id = s.customer_id
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, TIMESTAMP '2024-06-01 00:00:00' FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM customer_current c WHERE c.customer_id = s.customer_id)
