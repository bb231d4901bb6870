WITH /*SALES_CTES*/
SELECT e.customer_id, e.sales_date, e.total_cost, date_trunc('month', e.sales_date)::DATE AS sales_date_month,
       sum(e.total_cost) OVER (PARTITION BY e.customer_id, date_trunc('month', e.sales_date)) AS total_sales
FROM enriched e
