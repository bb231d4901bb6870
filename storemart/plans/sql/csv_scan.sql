WITH /*SALES_CTES*/
SELECT file_path, line_no, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity, total_cost
FROM raw
