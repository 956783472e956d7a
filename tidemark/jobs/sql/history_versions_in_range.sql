SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time, is_current
FROM customer_history
WHERE start_time < end_time AND start_time < TIMESTAMP '2024-04-01' AND end_time > TIMESTAMP '2024-01-01'
