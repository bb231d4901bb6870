WITH /*SALES_CTES*/,
bought AS (
    SELECT DISTINCT customer_id, sales_date, lower(trim(product_name)) AS product
    FROM sales
    WHERE customer_id IN (SELECT customer_id FROM customer_master) AND store_id IN (SELECT id FROM store_master)
      AND sales_person_id IN (SELECT id FROM sales_team)
      AND customer_id <> 1 AND sales_date IS NOT NULL AND trim(product_name) <> ''
),
baskets AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sales_date FROM bought)),
each AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_baskets
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.sales_date = b.sales_date AND a.product < b.product
    GROUP BY ALL
)
SELECT product_a, product_b, n_baskets, n_baskets / ea.n AS confidence_ab, n_baskets / eb.n AS confidence_ba,
       (n_baskets / ea.n) / (eb.n / baskets.n) AS lift
FROM pairs JOIN each ea ON ea.product = product_a JOIN each eb ON eb.product = product_b, baskets
