WITH /*SALES_CTES*/
SELECT c.customer_id, c.store_id, c.product_name, c.sales_date, c.sales_person_id, c.price, c.quantity,
       c.total_cost, c.additional_column
FROM conformed c JOIN pending p USING (file_path)
