-- Keys occurring more than once.
SELECT customer_id, count(*) AS record_count FROM customer_current GROUP BY customer_id HAVING count(*) > 1
