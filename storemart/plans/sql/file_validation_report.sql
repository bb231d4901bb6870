WITH /*SALES_CTES*/
SELECT file_path,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict,
       reason,
       CAST(CASE WHEN route = 'error' THEN 0 ELSE len(missing) END AS INTEGER) AS missing_count,
       CAST(data_lines AS BIGINT) AS data_lines
FROM verdicts
