WITH /*SALES_CTES*/,
listing AS (
    SELECT name, current_price, old_price
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id DESC) AS rn FROM product_master WHERE name IS NOT NULL)
    WHERE rn = 1
)
SELECT s.product_name, s.price, l.name IS NOT NULL AS matched, l.current_price, l.old_price, count(*) AS n_rows
FROM sales s LEFT JOIN listing l ON l.name = s.product_name
WHERE s.price IS NOT NULL
  AND (l.name IS NULL OR NOT (coalesce(s.price = l.current_price, false) OR coalesce(s.price = l.old_price, false)))
GROUP BY s.product_name, s.price, l.name IS NOT NULL, l.current_price, l.old_price
