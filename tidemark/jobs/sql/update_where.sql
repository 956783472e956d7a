-- Missing states set to UNKNOWN and stamped.
SELECT customer_id, first_name, last_name, email, street, city,
  coalesce(state, 'UNKNOWN') AS state, country,
  CASE WHEN state IS NULL THEN TIMESTAMP '2024-06-01 00:00:00' ELSE update_timestamp END AS update_timestamp
FROM customer_current
