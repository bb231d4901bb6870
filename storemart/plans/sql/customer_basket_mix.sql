WITH /*SALES_CTES*/,
spend AS (
    SELECT date_trunc('month', sales_date)::DATE AS month, customer_id, product_name, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(38, 2)) AS spend
    FROM sales
    WHERE customer_id IN (SELECT customer_id FROM customer_master) AND store_id IN (SELECT id FROM store_master)
      AND sales_person_id IN (SELECT id FROM sales_team)
    GROUP BY ALL
),
named AS (
    SELECT *, sum(CASE WHEN customer_id <> 1 THEN spend ELSE 0 END) OVER (PARTITION BY month, product_name) AS product_spend,
           sum(CASE WHEN customer_id <> 1 THEN spend ELSE 0 END) OVER (PARTITION BY month) AS month_spend,
           sum(spend) OVER (PARTITION BY month, customer_id) AS own_spend
    FROM spend
)
SELECT month AS sales_date_month, customer_id, product_name, spend,
       CASE WHEN own_spend <> 0 THEN CAST(spend AS DOUBLE) / CAST(own_spend AS DOUBLE) END AS share,
       CASE WHEN month_spend <> 0 THEN CAST(product_spend AS DOUBLE) / CAST(month_spend AS DOUBLE) END AS named_share
FROM named
