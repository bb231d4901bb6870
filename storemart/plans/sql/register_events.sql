WITH /*SALES_CTES*/
SELECT regexp_extract(p.file_path, '[^/]*$') AS file_name, p.file_path AS file_location, 'A' AS status
FROM pending p JOIN verdicts v USING (file_path)
WHERE v.reason IS NULL
