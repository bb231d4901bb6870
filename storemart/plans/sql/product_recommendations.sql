WITH /*SALES_CTES*/,
bought AS (
    SELECT DISTINCT s.customer_id, lower(trim(s.product_name)) AS product_name
    FROM sales s
    JOIN customer_master c ON c.customer_id = s.customer_id
    JOIN store_master st ON st.id = s.store_id
    JOIN sales_team t ON t.id = s.sales_person_id
    WHERE s.sales_date < DATE '2024-06-01' AND s.customer_id <> 1 AND trim(s.product_name) <> ''
),
products AS (SELECT product_name, count(*) AS buyers FROM bought GROUP BY product_name),
new AS (
    SELECT c.customer_id, p.product_name, p.buyers
    FROM (SELECT DISTINCT customer_id FROM bought) c, products p
    WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = c.customer_id AND b.product_name = p.product_name)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_name) AS INTEGER) AS rank, product_name
FROM new
QUALIFY rank <= 5
