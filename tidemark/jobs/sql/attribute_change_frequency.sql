-- Changes per attribute between consecutive versions.
WITH o AS (
  SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(street) OVER w AS p_street, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(country) OVER w AS p_country, row_number() OVER w AS rn
  FROM customer_history WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY start_time NULLS FIRST, end_time NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST)),
t AS (SELECT * FROM o WHERE rn > 1)
SELECT 'first_name' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE first_name IS DISTINCT FROM p_first_name) AS changes FROM t UNION ALL SELECT 'last_name' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE last_name IS DISTINCT FROM p_last_name) AS changes FROM t UNION ALL SELECT 'email' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE email IS DISTINCT FROM p_email) AS changes FROM t UNION ALL SELECT 'street' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE street IS DISTINCT FROM p_street) AS changes FROM t UNION ALL SELECT 'city' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE city IS DISTINCT FROM p_city) AS changes FROM t UNION ALL SELECT 'state' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE state IS DISTINCT FROM p_state) AS changes FROM t UNION ALL SELECT 'country' AS column_name, (SELECT count(*) FROM t) AS transitions, count(*) FILTER (WHERE country IS DISTINCT FROM p_country) AS changes FROM t
