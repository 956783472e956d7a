-- Current rows plus every logged plain insert stamped with the load time.
SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp FROM customer_current
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, TIMESTAMP '2024-06-01 00:00:00' FROM customer_changes WHERE change_action = 'INSERT' AND NOT is_update
