WITH /*SALES_CTES*/
SELECT regexp_extract(p.file_path, '[^/]*$') AS file_name, p.file_path AS file_location,
       CASE WHEN v.reason IS NULL THEN 'C' ELSE 'E' END AS status
FROM pending p JOIN verdicts v USING (file_path)
