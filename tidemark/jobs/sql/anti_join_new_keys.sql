-- Staged keys absent from the current table.
SELECT customer_id, count(*) AS staged_rows FROM customer_raw
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_current WHERE customer_id IS NOT NULL)
GROUP BY customer_id
