WITH /*SALES_CTES*/
SELECT s.customer_id, s.store_id, s.sales_date, s.sales_person_id, s.total_cost,
       st.address AS store_address, st.store_manager_name
FROM sales s JOIN store_master st ON st.id = s.store_id
