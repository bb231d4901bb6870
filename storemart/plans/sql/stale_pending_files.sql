WITH /*SALES_CTES*/
SELECT p.file_path, p.modified_at,
       CAST(floor(epoch(TIMESTAMP '2024-07-01 00:00:00' - p.modified_at) / 3600) AS BIGINT) AS waiting_hours,
       e.last_event_at AT TIME ZONE 'UTC' AS last_opened_at
FROM pending p LEFT JOIN latest_events e ON e.file_location = p.file_path
WHERE p.modified_at < TIMESTAMP '2024-06-30 00:00:00'
