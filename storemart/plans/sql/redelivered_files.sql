WITH /*SALES_CTES*/,
contents AS (
    SELECT file_path, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body, count(*) AS n_lines
    FROM landing_lines GROUP BY file_path
),
listed AS (
    SELECT f.file_path, f.modified_at, c.body, c.n_lines
    FROM landing_files f JOIN contents c USING (file_path) WHERE f.size_bytes > 0
),
grouped AS (
    SELECT body, n_lines, count(*) AS copies, arg_min(file_path, (modified_at, file_path)) AS original_path
    FROM listed GROUP BY body, n_lines HAVING count(*) >= 2
)
SELECT l.file_path, g.original_path, CAST(g.copies AS INTEGER) AS copies
FROM listed l JOIN grouped g USING (body, n_lines)
