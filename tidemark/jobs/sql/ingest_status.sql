-- Load status of every stage file.
SELECT l.file_path, l.size_bytes, l.modified_at, coalesce(r.n, 0) AS rows_loaded, coalesce(r.d, 0) AS distinct_rows,
  coalesce(r.n, 0) > 0 AS loaded
FROM landing_files l LEFT JOIN (
  SELECT file_path, count(*) AS n, count(DISTINCT file_row) AS d FROM customer_raw GROUP BY 1) r ON l.file_path = r.file_path
