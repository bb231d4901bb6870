WITH /*SALES_CTES*/,
closed AS (
    SELECT f.file_path FROM landing_files f JOIN latest_events e ON e.file_location = f.file_path WHERE e.status = 'C'
),
kept AS (
    SELECT c.* FROM conformed c WHERE c.file_path IN (SELECT file_path FROM closed UNION SELECT file_path FROM pending)
),
mart AS (
    SELECT s.store_id, s.sales_person_id, any_value(t.first_name || ' ' || t.last_name) AS full_name,
           strftime(s.sales_date, '%Y-%m') AS sales_month, CAST(sum(s.total_cost) AS DECIMAL(18, 2)) AS total_sales
    FROM kept s
    JOIN customer_master c ON c.customer_id = s.customer_id
    JOIN store_master st ON st.id = s.store_id
    JOIN sales_team t ON t.id = s.sales_person_id
    GROUP BY s.store_id, s.sales_person_id, strftime(s.sales_date, '%Y-%m')
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY store_id, sales_month ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS rank
    FROM mart
)
SELECT store_id, sales_person_id, full_name, sales_month, total_sales, rank,
       CAST(CASE WHEN rank <= 1 AND total_sales IS NOT NULL THEN round(total_sales * 0.01, 2) ELSE 0 END AS DECIMAL(10, 2)) AS incentive
FROM ranked
