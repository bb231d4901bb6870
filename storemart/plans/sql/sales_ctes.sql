mandatory AS (
    SELECT ['customer_id', 'store_id', 'product_name', 'sales_date',
            'sales_person_id', 'price', 'quantity', 'total_cost'] AS names
),
heads AS (
    SELECT file_path,
           list_transform(
               regexp_extract_all(
                   regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') || ',',
                   '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda x: CASE WHEN length(x) >= 2 AND left(x, 1) = '"' AND right(x, 1) = '"'
                         THEN replace(x[2:-2], '""', '"') ELSE x END) AS header
    FROM landing_lines
    WHERE line_no = 1
),
line_counts AS (
    SELECT file_path, count(*) AS data_lines FROM landing_lines WHERE line_no > 1 GROUP BY file_path
),
catalog AS (
    SELECT f.file_path, f.size_bytes, f.modified_at AT TIME ZONE 'UTC' AS modified_at,
           CASE WHEN ends_with(f.file_path, '.csv') THEN 'csv' ELSE 'error' END AS route,
           CASE WHEN ends_with(f.file_path, '.csv') THEN coalesce(h.header, []::VARCHAR[]) END AS header,
           coalesce(c.data_lines, 0) AS data_lines
    FROM landing_files f
    LEFT JOIN heads h USING (file_path)
    LEFT JOIN line_counts c USING (file_path)
),
verdicts AS (
    SELECT c.*,
           list_filter(m.names, lambda x: NOT list_contains(c.header, x)) AS missing,
           CASE WHEN c.route = 'error' THEN 'not_csv'
                WHEN len(list_filter(m.names, lambda x: NOT list_contains(c.header, x))) > 0 THEN 'missing_columns'
                WHEN len(list_distinct(c.header)) < len(c.header) THEN 'duplicate_columns'
           END AS reason
    FROM catalog c, mandatory m
),
accepted AS (
    SELECT v.file_path, v.header, v.modified_at,
           list_sort(list_distinct(list_filter(v.header, lambda x: NOT list_contains(m.names, x)))) AS extras
    FROM verdicts v, mandatory m
    WHERE v.reason IS NULL
),
records AS (
    SELECT l.file_path, l.line_no, a.header, a.extras,
           list_transform(
               regexp_extract_all(regexp_replace(l.line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda x: CASE WHEN length(x) >= 2 AND left(x, 1) = '"' AND right(x, 1) = '"'
                         THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
    FROM landing_lines l JOIN accepted a USING (file_path)
    WHERE l.line_no > 1
),
raw AS (
    SELECT file_path, line_no,
           nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
           nullif(fields[list_position(header, 'store_id')], '') AS store_id,
           nullif(fields[list_position(header, 'product_name')], '') AS product_name,
           nullif(fields[list_position(header, 'sales_date')], '') AS sales_date,
           nullif(fields[list_position(header, 'sales_person_id')], '') AS sales_person_id,
           nullif(fields[list_position(header, 'price')], '') AS price,
           nullif(fields[list_position(header, 'quantity')], '') AS quantity,
           nullif(fields[list_position(header, 'total_cost')], '') AS total_cost,
           CASE WHEN len(extras) > 0 THEN array_to_string(
               list_filter(list_transform(extras, lambda e: nullif(fields[list_position(header, e)], '')),
                           lambda x: x IS NOT NULL), ', ') END AS additional_column
    FROM records
),
conformed AS (
    SELECT file_path, line_no,
           CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(trim(store_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(store_id) AS BIGINT) END AS store_id,
           product_name,
           CASE WHEN regexp_full_match(trim(sales_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try(make_date(CAST(split_part(trim(sales_date), '-', 1) AS BIGINT),
                                   CAST(split_part(trim(sales_date), '-', 2) AS BIGINT),
                                   CAST(split_part(trim(sales_date), '-', 3) AS BIGINT))) END AS sales_date,
           CASE WHEN regexp_full_match(trim(sales_person_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(sales_person_id) AS BIGINT) END AS sales_person_id,
           CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(price) AS DECIMAL(10, 2)) END AS price,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(trim(total_cost), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total_cost) AS DECIMAL(18, 2)) END AS total_cost,
           additional_column
    FROM raw
),
sales AS (
    SELECT customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity, total_cost, additional_column
    FROM conformed
),
enriched AS (
    SELECT s.customer_id, s.store_id, s.sales_date, s.sales_person_id, s.total_cost,
           c.first_name, c.last_name, c.address, c.pincode, c.phone_number,
           st.address AS store_address, st.store_manager_name,
           t.first_name AS sales_person_first_name, t.last_name AS sales_person_last_name,
           t.address AS sales_person_address, t.pincode AS sales_person_pincode,
           t.joining_date AS sales_person_joining_date, t.manager_id, t.is_manager
    FROM sales s
    JOIN customer_master c ON c.customer_id = s.customer_id
    JOIN store_master st ON st.id = s.store_id
    JOIN sales_team t ON t.id = s.sales_person_id
),
customer_mart AS (
    SELECT e.customer_id,
           any_value(e.first_name || ' ' || e.last_name) AS full_name,
           any_value(e.address) AS address,
           any_value(e.phone_number) AS phone_number,
           date_trunc('month', e.sales_date)::DATE AS sales_date_month,
           CAST(sum(e.total_cost) AS DECIMAL(18, 2)) AS total_sales
    FROM enriched e
    GROUP BY e.customer_id, date_trunc('month', e.sales_date)::DATE
),
team_mart AS (
    SELECT store_id, sales_person_id,
           any_value(sales_person_first_name || ' ' || sales_person_last_name) AS full_name,
           strftime(sales_date, '%Y-%m') AS sales_month,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales
    FROM enriched
    GROUP BY store_id, sales_person_id, strftime(sales_date, '%Y-%m')
),
latest_events AS (
    SELECT file_location, status, created_date AS last_event_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_location
            ORDER BY created_date DESC NULLS LAST, id DESC) AS rn
        FROM staging_ledger
    ) WHERE rn = 1
),
pending AS (
    SELECT f.file_path, f.modified_at AT TIME ZONE 'UTC' AS modified_at, e.file_location IS NOT NULL AS previously_opened
    FROM landing_files f
    LEFT JOIN latest_events e ON e.file_location = f.file_path
    WHERE e.file_location IS NULL OR e.status IS NULL OR e.status NOT IN ('C', 'E')
)
