-- Distinct key and city pairs of current rows and open versions.
SELECT customer_id, city FROM customer_current
UNION
SELECT customer_id, city FROM customer_history WHERE is_current
