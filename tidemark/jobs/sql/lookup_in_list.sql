-- Current rows of listed keys.
SELECT * FROM customer_current WHERE customer_id IN (0, 1, 2, 3, 1099511627777)
