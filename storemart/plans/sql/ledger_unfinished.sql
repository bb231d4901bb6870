WITH /*SALES_CTES*/
SELECT f.file_path, regexp_extract(f.file_path, '[^/]*$') AS file_name, e.last_event_at AT TIME ZONE 'UTC' AS opened_at
FROM landing_files f JOIN latest_events e ON e.file_location = f.file_path
WHERE e.status IS NULL OR e.status NOT IN ('C', 'E')
