-- Column profile of staging.
SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(customer_id AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(customer_id AS VARCHAR) <> '' AND regexp_matches(CAST(customer_id AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(customer_id AS VARCHAR)) > 256) AS long_values, count(DISTINCT customer_id) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE first_name IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(first_name AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(first_name AS VARCHAR) <> '' AND regexp_matches(CAST(first_name AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(first_name AS VARCHAR)) > 256) AS long_values, count(DISTINCT first_name) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE last_name IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(last_name AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(last_name AS VARCHAR) <> '' AND regexp_matches(CAST(last_name AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(last_name AS VARCHAR)) > 256) AS long_values, count(DISTINCT last_name) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(email AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(email AS VARCHAR) <> '' AND regexp_matches(CAST(email AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(email AS VARCHAR)) > 256) AS long_values, count(DISTINCT email) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'street' AS column_name, count(*) AS rows, count(*) FILTER (WHERE street IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(street AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(street AS VARCHAR) <> '' AND regexp_matches(CAST(street AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(street AS VARCHAR)) > 256) AS long_values, count(DISTINCT street) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(city AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(city AS VARCHAR) <> '' AND regexp_matches(CAST(city AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(city AS VARCHAR)) > 256) AS long_values, count(DISTINCT city) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(state AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(state AS VARCHAR) <> '' AND regexp_matches(CAST(state AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(state AS VARCHAR)) > 256) AS long_values, count(DISTINCT state) AS distinct_values
FROM customer_raw
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS nulls,
  count(*) FILTER (WHERE CAST(country AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE CAST(country AS VARCHAR) <> '' AND regexp_matches(CAST(country AS VARCHAR), '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
  count(*) FILTER (WHERE length(CAST(country AS VARCHAR)) > 256) AS long_values, count(DISTINCT country) AS distinct_values
FROM customer_raw
