-- Open versions.
SELECT * FROM customer_history WHERE is_current
