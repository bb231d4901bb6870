WITH /*SALES_CTES*/
SELECT *, CAST(price * quantity AS DECIMAL(18, 2)) AS expected_total
FROM sales
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_cost IS NOT NULL AND total_cost <> price * quantity
