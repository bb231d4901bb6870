WITH /*SALES_CTES*/
SELECT * FROM sales
ORDER BY customer_id NULLS FIRST, store_id NULLS FIRST, product_name NULLS FIRST, sales_date NULLS FIRST,
         sales_person_id NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, total_cost NULLS FIRST,
         additional_column NULLS FIRST
LIMIT 20
