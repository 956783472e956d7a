-- All versions of customer 0.
SELECT * FROM customer_history WHERE customer_id = 0
