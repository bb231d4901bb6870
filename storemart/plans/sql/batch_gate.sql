WITH /*SALES_CTES*/,
counts AS (
    SELECT (SELECT count(*) FROM landing_files) AS n_listed,
           count(*) AS n_pending,
           count(*) FILTER (WHERE v.route = 'csv') AS n_pending_csv,
           count(*) FILTER (WHERE v.reason IS NULL) AS n_pending_accepted
    FROM pending p JOIN verdicts v USING (file_path)
)
SELECT n_listed, n_pending, n_pending_csv, n_pending_accepted,
       CASE WHEN n_listed = 0 THEN 'no_files' WHEN n_pending = 0 THEN 'nothing_pending'
            WHEN n_pending_csv = 0 THEN 'no_csv_files' WHEN n_pending_accepted = 0 THEN 'no_valid_csv_files'
            ELSE 'ok' END AS outcome
FROM counts
