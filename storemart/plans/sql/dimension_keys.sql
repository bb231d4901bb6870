WITH keyed AS (
    SELECT 'customer_master' AS table_name, customer_id AS k FROM customer_master
    UNION ALL SELECT 'store_master', id FROM store_master
    UNION ALL SELECT 'sales_team', id FROM sales_team
    UNION ALL SELECT 'product_master', id FROM product_master
),
per_key AS (SELECT table_name, k, count(*) AS n FROM keyed GROUP BY table_name, k)
SELECT table_name, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS n_null_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS n_duplicate_keys
FROM per_key GROUP BY table_name
