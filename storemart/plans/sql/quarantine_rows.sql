WITH /*SALES_CTES*/
SELECT v.file_path, v.reason, l.line_no, regexp_replace(l.line, '\r$', '') AS line
FROM verdicts v LEFT JOIN landing_lines l USING (file_path)
WHERE v.reason IS NOT NULL
