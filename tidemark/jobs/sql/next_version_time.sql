-- Next greater start per key.
SELECT h.customer_id, h.start_time, h.end_time,
  (SELECT min(h2.start_time) FROM customer_history h2
   WHERE h2.customer_id IS NOT DISTINCT FROM h.customer_id AND h2.start_time > h.start_time) AS next_start_time
FROM customer_history h
