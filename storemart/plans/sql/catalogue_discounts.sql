WITH /*SALES_CTES*/,
numbered AS (
    SELECT row_number() OVER () AS sale, * FROM sales
    WHERE store_id IS NOT NULL AND sales_date IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
),
listed AS (
    SELECT s.*, CASE WHEN (p.updated_date AT TIME ZONE 'UTC')::DATE > s.sales_date THEN p.old_price ELSE p.current_price END AS list_price
    FROM numbered s
    LEFT JOIN product_master p ON p.name = s.product_name
        AND (p.created_date IS NULL OR (p.created_date AT TIME ZONE 'UTC')::DATE <= s.sales_date)
    QUALIFY row_number() OVER (PARTITION BY s.sale ORDER BY p.created_date DESC NULLS LAST, p.id DESC NULLS LAST) = 1
)
SELECT store_id, date_trunc('month', sales_date)::DATE AS month, count(*) AS n_rows, count(list_price) AS n_priced,
       CAST(coalesce(sum(list_price * quantity), 0) AS DECIMAL(38, 2)) AS list_value,
       CAST(coalesce(sum(price * quantity) FILTER (WHERE list_price IS NOT NULL), 0) AS DECIMAL(38, 2)) AS sold_value,
       CAST(coalesce(sum((list_price - price) * quantity), 0) AS DECIMAL(38, 2)) AS discount
FROM listed
GROUP BY ALL
