WITH /*SALES_CTES*/
SELECT v.file_path, list_sort(list_distinct(list_filter(v.header, lambda x: NOT list_contains(m.names, x)))) AS extras
FROM verdicts v, mandatory m
WHERE v.route = 'csv'
