WITH /*SALES_CTES*/,
loaded AS (SELECT c.* FROM conformed c JOIN pending p USING (file_path))
SELECT CAST((SELECT count(*) FROM landing_files) AS BIGINT) AS n_listed,
       CAST((SELECT count(*) FROM pending) AS BIGINT) AS n_pending,
       CAST((SELECT count(*) FROM pending p JOIN verdicts v USING (file_path) WHERE v.reason IS NULL) AS BIGINT) AS n_accepted,
       CAST((SELECT count(*) FROM pending p JOIN verdicts v USING (file_path) WHERE v.reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST((SELECT count(*) FROM loaded) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(DISTINCT coalesce(date_trunc('month', sales_date)::DATE, DATE '0001-01-01')) FROM loaded) AS BIGINT) AS months_refreshed
