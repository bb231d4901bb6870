WITH /*SALES_CTES*/,
totals AS (
    SELECT store_id, date_trunc('month', sales_date)::DATE AS month, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales
    FROM sales WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY store_id, date_trunc('month', sales_date)::DATE
)
SELECT t.store_id, t.month, t.total_sales, p.total_sales AS prior_year_total,
       CAST(t.total_sales - p.total_sales AS DECIMAL(18, 2)) AS change,
       CASE WHEN p.total_sales <> 0 THEN CAST(t.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS ratio
FROM totals t
LEFT JOIN totals p ON p.store_id = t.store_id AND p.month = (t.month - INTERVAL 12 MONTH)::DATE
