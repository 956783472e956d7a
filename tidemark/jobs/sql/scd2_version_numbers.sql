-- Versions numbered per key, oldest first.
SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time, is_current, CAST(row_number() OVER (PARTITION BY customer_id
  ORDER BY start_time NULLS FIRST, end_time NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, is_current NULLS FIRST) AS INTEGER) AS version
FROM customer_history WHERE customer_id IS NOT NULL
