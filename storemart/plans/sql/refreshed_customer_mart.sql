WITH /*SALES_CTES*/,
closed AS (
    SELECT f.file_path FROM landing_files f JOIN latest_events e ON e.file_location = f.file_path WHERE e.status = 'C'
),
kept AS (
    SELECT c.* FROM conformed c WHERE c.file_path IN (SELECT file_path FROM closed UNION SELECT file_path FROM pending)
)
SELECT s.customer_id, any_value(c.first_name || ' ' || c.last_name) AS full_name, any_value(c.address) AS address,
       any_value(c.phone_number) AS phone_number, date_trunc('month', s.sales_date)::DATE AS sales_date_month,
       CAST(sum(s.total_cost) AS DECIMAL(18, 2)) AS total_sales
FROM kept s
JOIN customer_master c ON c.customer_id = s.customer_id
JOIN store_master st ON st.id = s.store_id
JOIN sales_team t ON t.id = s.sales_person_id
GROUP BY s.customer_id, date_trunc('month', s.sales_date)::DATE
