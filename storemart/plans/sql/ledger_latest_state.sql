WITH /*SALES_CTES*/
SELECT l.file_location, l.status, l.last_event_at AT TIME ZONE 'UTC' AS last_event_at,
       a.first_event_at AT TIME ZONE 'UTC' AS first_event_at, a.n_events
FROM latest_events l
JOIN (SELECT file_location, min(created_date) AS first_event_at, count(*) AS n_events
      FROM staging_ledger GROUP BY file_location) a
  ON a.file_location IS NOT DISTINCT FROM l.file_location
