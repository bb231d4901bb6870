WITH /*SALES_CTES*/
SELECT l.file_path, regexp_replace(l.line, '\r$', '') AS line, count(*) AS occurrences,
       CAST(min(l.line_no) AS INTEGER) AS first_line_no
FROM landing_lines l JOIN accepted a USING (file_path)
WHERE l.line_no > 1
GROUP BY l.file_path, regexp_replace(l.line, '\r$', '')
HAVING count(*) >= 2
