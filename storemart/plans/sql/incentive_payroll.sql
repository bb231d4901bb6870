WITH /*SALES_CTES*/,
landed AS (
    SELECT date_trunc('month', a.modified_at)::DATE AS month, c.store_id, c.sales_person_id,
           strftime(c.sales_date, '%Y-%m') AS sales_month, c.total_cost
    FROM conformed c
    JOIN accepted a USING (file_path)
    JOIN customer_master cm ON cm.customer_id = c.customer_id
    JOIN store_master st ON st.id = c.store_id
    JOIN sales_team t ON t.id = c.sales_person_id
),
payrolls AS (SELECT DISTINCT date_trunc('month', modified_at)::DATE AS payroll_month FROM accepted),
totals AS (
    SELECT payroll_month, store_id, sales_person_id, sales_month, sum(total_cost) AS total
    FROM payrolls JOIN landed ON month <= payroll_month GROUP BY ALL
),
dues AS (
    SELECT *, CAST(CASE WHEN total = max(total) OVER (PARTITION BY payroll_month, store_id, sales_month)
                        THEN round(total * 0.01, 2) ELSE 0 END AS DECIMAL(18, 2)) AS due
    FROM totals
),
steps AS (
    SELECT *, lag(due, 1, 0) OVER (PARTITION BY store_id, sales_person_id, sales_month ORDER BY payroll_month) AS previous FROM dues
)
SELECT payroll_month, store_id, sales_person_id, sales_month, due, CAST(due - previous AS DECIMAL(18, 2)) AS payment
FROM steps WHERE due <> previous
