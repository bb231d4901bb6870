WITH /*SALES_CTES*/,
totals AS (
    SELECT product_name, date_trunc('month', sales_date)::DATE AS month, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales
    FROM sales WHERE product_name IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY product_name, date_trunc('month', sales_date)::DATE
)
SELECT t.product_name, t.month, t.total_sales, p.total_sales AS previous_total,
       CAST(t.total_sales - p.total_sales AS DECIMAL(18, 2)) AS change,
       CASE WHEN p.total_sales <> 0 THEN CAST(t.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS ratio
FROM totals t
LEFT JOIN totals p ON p.product_name = t.product_name AND p.month = (t.month - INTERVAL 1 MONTH)::DATE
