WITH /*SALES_CTES*/,
monthly AS (
    SELECT customer_id, date_trunc('month', sales_date)::DATE AS month, sum(total_cost) AS total
    FROM enriched WHERE sales_date IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, m.month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*) AS n_customers, count(*) / any_value(s.cohort_size) AS retention,
       CAST(sum(m.total) AS DECIMAL(38, 2)) AS total_sales
FROM monthly m JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, m.month
