-- Distinct customers per staged file.
SELECT file_path, count(*) AS rows, count(DISTINCT customer_id) AS approx_customers FROM customer_raw GROUP BY 1
