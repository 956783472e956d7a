-- Open versions paired with logged plain deletes of their key.
SELECT h.customer_id, h.start_time, c.commit_seq
FROM customer_history h JOIN customer_changes c ON h.customer_id = c.customer_id
WHERE h.is_current AND c.change_action = 'DELETE' AND NOT c.is_update
