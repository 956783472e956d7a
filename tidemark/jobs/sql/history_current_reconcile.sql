-- Keys where current rows and open versions disagree.
WITH c AS (SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp AS ts, count(*) AS n FROM customer_current
           WHERE customer_id IS NOT NULL GROUP BY ALL),
h AS (SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time AS ts, count(*) AS n FROM customer_history
      WHERE customer_id IS NOT NULL AND is_current GROUP BY ALL),
j AS (SELECT coalesce(c.customer_id, h.customer_id) AS customer_id, coalesce(c.n, 0) AS cn, coalesce(h.n, 0) AS hn
      FROM c FULL OUTER JOIN h ON c.customer_id = h.customer_id AND c.first_name IS NOT DISTINCT FROM h.first_name AND c.last_name IS NOT DISTINCT FROM h.last_name AND c.email IS NOT DISTINCT FROM h.email AND c.street IS NOT DISTINCT FROM h.street AND c.city IS NOT DISTINCT FROM h.city AND c.state IS NOT DISTINCT FROM h.state AND c.country IS NOT DISTINCT FROM h.country AND c.ts IS NOT DISTINCT FROM h.ts)
SELECT customer_id, CAST(sum(cn) AS BIGINT) AS current_rows, CAST(sum(hn) AS BIGINT) AS open_versions,
  CASE WHEN sum(hn) = 0 THEN 'missing_in_history' WHEN sum(cn) = 0 THEN 'missing_in_current' ELSE 'different' END AS status
FROM j GROUP BY customer_id HAVING bool_or(cn <> hn)
