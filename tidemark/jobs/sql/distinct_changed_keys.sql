-- Keys with an update before-image.
SELECT DISTINCT customer_id FROM customer_changes
WHERE change_action = 'DELETE' AND is_update AND customer_id IS NOT NULL
