WITH /*SALES_CTES*/
SELECT store_id, sales_date, count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales
FROM sales
WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
GROUP BY store_id, sales_date
