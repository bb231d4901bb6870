WITH /*SALES_CTES*/,
monthly AS (
    SELECT DISTINCT customer_id, date_trunc('month', sales_date)::DATE AS month FROM enriched WHERE sales_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM monthly GROUP BY customer_id)
SELECT m.month, count(*) AS n_customers, count(*) FILTER (WHERE m.month = f.first_month) AS n_new,
       count(*) - count(*) FILTER (WHERE m.month = f.first_month) AS n_returning
FROM monthly m JOIN firsts f USING (customer_id)
GROUP BY m.month
