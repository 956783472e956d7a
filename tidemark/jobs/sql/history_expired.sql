-- Closed versions.
SELECT * FROM customer_history WHERE NOT is_current
