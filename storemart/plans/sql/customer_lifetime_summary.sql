WITH /*SALES_CTES*/
SELECT customer_id, min(sales_date) AS first_purchase, max(sales_date) AS last_purchase, count(*) AS n_sales,
       count(DISTINCT sales_date) AS n_days, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_spend,
       count(DISTINCT store_id) AS n_stores
FROM enriched
GROUP BY customer_id
