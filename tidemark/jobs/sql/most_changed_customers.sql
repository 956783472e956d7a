-- Top 20 keys by versions.
SELECT customer_id, versions, CAST(row_number() OVER (ORDER BY versions DESC, customer_id) AS INTEGER) AS rank
FROM (SELECT customer_id, count(*) AS versions FROM customer_history WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY versions DESC, customer_id LIMIT 20
