-- Staged rows with copies collapsed.
SELECT regexp_replace(file_path, '_retry[0-9]+(\.csv)$', '\1') AS file_path, file_row,
  any_value(customer_id) AS customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(email) AS email, any_value(street) AS street, any_value(city) AS city, any_value(state) AS state, any_value(country) AS country, count(*) AS copies
FROM customer_raw GROUP BY 1, 2
