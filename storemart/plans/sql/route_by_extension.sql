SELECT file_path, CASE WHEN ends_with(file_path, '.csv') THEN 'csv' ELSE 'error' END AS route
FROM landing_files
