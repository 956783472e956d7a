-- Versions valid at 2024-01-01.
SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time FROM customer_history
WHERE start_time <= TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00' < end_time
