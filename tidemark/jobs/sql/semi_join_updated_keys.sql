-- Open versions of keys with an update before-image.
SELECT * FROM customer_history
WHERE is_current AND customer_id IN (
  SELECT customer_id FROM customer_changes WHERE change_action = 'DELETE' AND is_update)
