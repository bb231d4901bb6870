WITH /*SALES_CTES*/,
totals AS (
    SELECT store_id, product_name, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM sales WHERE store_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY store_id, product_name
    HAVING sum(total_cost) IS NOT NULL
),
ranked AS (
    SELECT store_id, product_name, CAST(rank() OVER (PARTITION BY store_id ORDER BY total_sales DESC) AS INTEGER) AS rank,
           total_sales, quantity
    FROM totals
)
SELECT * FROM ranked WHERE rank <= 5
