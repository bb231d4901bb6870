WITH /*SALES_CTES*/
SELECT date_trunc('month', a.modified_at)::DATE AS drop_month,
       date_trunc('month', c.sales_date)::DATE AS sales_date_month,
       count(*) AS n_rows, CAST(sum(c.total_cost) AS DECIMAL(18, 2)) AS total_cost
FROM conformed c JOIN accepted a USING (file_path)
WHERE c.sales_date IS NOT NULL
  AND date_trunc('month', c.sales_date)::DATE < date_trunc('month', a.modified_at)::DATE
GROUP BY 1, 2
