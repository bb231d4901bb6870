WITH /*SALES_CTES*/,
listing AS (
    SELECT name, current_price, old_price, expiry_date
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id DESC) AS rn FROM product_master WHERE name IS NOT NULL)
    WHERE rn = 1
)
SELECT s.*, l.current_price, l.old_price, l.expiry_date
FROM sales s LEFT JOIN listing l ON l.name = s.product_name
