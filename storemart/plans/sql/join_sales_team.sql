WITH /*SALES_CTES*/
SELECT s.customer_id, s.store_id, s.sales_date, s.sales_person_id, s.total_cost,
       t.first_name AS sales_person_first_name, t.last_name AS sales_person_last_name,
       t.address AS sales_person_address, t.pincode AS sales_person_pincode,
       t.joining_date AS sales_person_joining_date, t.manager_id, t.is_manager
FROM sales s JOIN sales_team t ON t.id = s.sales_person_id
