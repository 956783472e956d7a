-- Keys breaking the Type 2 rules.
WITH h AS (SELECT *, row_number() OVER () AS rid FROM customer_history WHERE customer_id IS NOT NULL),
pairs AS (
  SELECT a.customer_id, count(*) AS n FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.rid < b.rid
  WHERE a.start_time IS NOT NULL AND a.end_time IS NOT NULL AND b.start_time IS NOT NULL AND b.end_time IS NOT NULL
    AND greatest(a.start_time, b.start_time) < least(a.end_time, b.end_time)
  GROUP BY a.customer_id),
stats AS (
  SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions,
    count(*) FILTER (WHERE is_current IS NULL OR (is_current AND end_time IS DISTINCT FROM TIMESTAMP '9999-12-31 00:00:00')
                     OR (NOT is_current AND end_time = TIMESTAMP '9999-12-31 00:00:00')) AS flag_mismatches
  FROM h GROUP BY customer_id)
SELECT s.customer_id, CAST(versions AS BIGINT) AS versions, CAST(open_versions AS BIGINT) AS open_versions,
  CAST(coalesce(p.n, 0) AS BIGINT) AS overlapping_pairs, CAST(flag_mismatches AS BIGINT) AS flag_mismatches,
  s.customer_id IN (SELECT customer_id FROM customer_current WHERE customer_id IS NOT NULL) AS in_current
FROM stats s LEFT JOIN pairs p ON s.customer_id = p.customer_id
WHERE open_versions > 1 OR coalesce(p.n, 0) > 0 OR flag_mismatches > 0
  OR (open_versions = 0 AND s.customer_id IN (SELECT customer_id FROM customer_current WHERE customer_id IS NOT NULL))
