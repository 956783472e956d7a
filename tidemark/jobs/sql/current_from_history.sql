WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY start_time DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      email DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) AS place
  FROM customer_history WHERE is_current AND customer_id IS NOT NULL),
rebuilt AS (SELECT * FROM ranked WHERE place = 1),
stored AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM customer_current WHERE customer_id IS NOT NULL),
equal_keys AS (
  SELECT r.customer_id FROM rebuilt r JOIN stored s ON r.customer_id = s.customer_id
  WHERE s.n = 1 AND r.first_name IS NOT DISTINCT FROM s.first_name AND r.last_name IS NOT DISTINCT FROM s.last_name
    AND r.email IS NOT DISTINCT FROM s.email AND r.street IS NOT DISTINCT FROM s.street AND r.city IS NOT DISTINCT FROM s.city
    AND r.state IS NOT DISTINCT FROM s.state AND r.country IS NOT DISTINCT FROM s.country
    AND r.start_time IS NOT DISTINCT FROM s.update_timestamp),
every_key AS (SELECT customer_id FROM rebuilt UNION SELECT customer_id FROM stored)
SELECT k.customer_id, r.first_name, r.last_name, r.email, r.street, r.city, r.state, r.country, r.start_time AS update_timestamp,
  CASE WHEN r.customer_id IS NULL THEN 'missing_in_history'
       WHEN k.customer_id NOT IN (SELECT customer_id FROM stored) THEN 'missing_in_current'
       WHEN k.customer_id IN (SELECT customer_id FROM equal_keys) THEN 'same' ELSE 'different' END AS status
FROM every_key k LEFT JOIN rebuilt r ON k.customer_id = r.customer_id
