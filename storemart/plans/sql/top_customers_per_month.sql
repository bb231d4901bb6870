WITH /*SALES_CTES*/,
ranked AS (
    SELECT sales_date_month, customer_id,
           CAST(rank() OVER (PARTITION BY sales_date_month ORDER BY total_sales DESC) AS INTEGER) AS rank,
           full_name, total_sales
    FROM customer_mart
    WHERE sales_date_month IS NOT NULL AND total_sales IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
