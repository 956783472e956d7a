-- Late files and how many later labels overtook each.
WITH f AS (
  SELECT file_path, modified_at,
    try_strptime(regexp_extract(regexp_extract(file_path, '^.*customer_(.*)$', 1), '^([0-9]{14})', 1), '%Y%m%d%H%M%S') AS batch_label
  FROM landing_files),
g AS (SELECT *, CAST(trunc(date_diff('microsecond', batch_label, modified_at) / 1000000) AS BIGINT) AS lag_seconds
      FROM f WHERE batch_label IS NOT NULL)
SELECT a.file_path, a.batch_label, a.modified_at, a.lag_seconds,
  (SELECT count(*) FROM g b WHERE b.file_path <> a.file_path AND b.batch_label > a.batch_label AND b.modified_at < a.modified_at) AS overtaken_by
FROM g a WHERE a.lag_seconds > 3600
