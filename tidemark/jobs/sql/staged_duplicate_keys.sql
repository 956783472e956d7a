-- Keys repeated within a file.
SELECT file_path, customer_id, count(*) AS rows, count(DISTINCT (first_name, last_name, email, street, city, state, country)) AS variants
FROM customer_raw WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
