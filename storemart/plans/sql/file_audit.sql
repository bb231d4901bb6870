WITH /*SALES_CTES*/
SELECT CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict, reason,
       count(*) AS n_files, CAST(sum(data_lines) AS BIGINT) AS data_lines
FROM verdicts WHERE size_bytes > 0
GROUP BY 1, 2
