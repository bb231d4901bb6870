WITH /*SALES_CTES*/
SELECT product_name, date_trunc('month', sales_date)::DATE AS month, count(*) AS n_rows,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_sales
FROM sales
WHERE product_name IS NOT NULL AND sales_date IS NOT NULL
GROUP BY product_name, date_trunc('month', sales_date)::DATE
