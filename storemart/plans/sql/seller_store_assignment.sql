WITH /*SALES_CTES*/,
per_store AS (
    SELECT sales_person_id, store_id, count(*) AS n_sales, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales
    FROM sales WHERE sales_person_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY sales_person_id, store_id
)
SELECT sales_person_id, store_id, n_sales, total_sales,
       CAST(n_sales AS DOUBLE) / sum(n_sales) OVER (PARTITION BY sales_person_id) AS share,
       row_number() OVER (PARTITION BY sales_person_id ORDER BY n_sales DESC, store_id) = 1 AS is_primary
FROM per_store
