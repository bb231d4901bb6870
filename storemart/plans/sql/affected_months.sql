WITH /*SALES_CTES*/
SELECT date_trunc('month', c.sales_date)::DATE AS sales_date_month, count(*) AS n_rows
FROM conformed c JOIN pending p USING (file_path)
GROUP BY 1
