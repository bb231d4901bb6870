WITH /*SALES_CTES*/
SELECT array_to_string(header, ',') AS header_text, count(*) AS n_files,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       bool_and(reason IS NULL) AS accepted
FROM verdicts
WHERE route = 'csv' AND size_bytes > 0
GROUP BY array_to_string(header, ',')
