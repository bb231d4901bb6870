SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, size_bytes,
       modified_at AT TIME ZONE 'UTC' AS modified_at
FROM landing_files
