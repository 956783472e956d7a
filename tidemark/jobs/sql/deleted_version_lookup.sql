SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time, is_current
FROM customer_history h
WHERE EXISTS (
  SELECT 1 FROM customer_changes c
  WHERE c.change_action = 'DELETE' AND NOT c.is_update AND c.customer_id = h.customer_id AND c.first_name = h.first_name)
