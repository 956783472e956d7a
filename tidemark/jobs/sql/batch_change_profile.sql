-- Per file: new, changed and unchanged keys.
WITH fk AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY file_path, customer_id ORDER BY file_row DESC) AS rn
                 FROM customer_raw r WHERE customer_id IS NOT NULL) WHERE rn = 1),
k AS (
  SELECT fk.file_path, fk.customer_id, count(c.customer_id) AS has, bool_or(coalesce(coalesce(c.first_name <> fk.first_name, false) OR coalesce(c.last_name <> fk.last_name, false) OR coalesce(c.email <> fk.email, false) OR coalesce(c.street <> fk.street, false) OR coalesce(c.city <> fk.city, false) OR coalesce(c.state <> fk.state, false) OR coalesce(c.country <> fk.country, false), false)) AS chg
  FROM fk LEFT JOIN customer_current c ON c.customer_id = fk.customer_id GROUP BY 1, 2),
t AS (SELECT file_path, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_keys FROM customer_raw GROUP BY 1)
SELECT t.file_path, t.rows, t.null_keys,
  CAST(coalesce((SELECT count(*) FROM k WHERE k.file_path = t.file_path AND has = 0), 0) AS BIGINT) AS new_keys,
  CAST(coalesce((SELECT count(*) FROM k WHERE k.file_path = t.file_path AND has > 0 AND chg), 0) AS BIGINT) AS changed_keys,
  CAST(coalesce((SELECT count(*) FROM k WHERE k.file_path = t.file_path AND has > 0 AND NOT chg), 0) AS BIGINT) AS unchanged_keys
FROM t
