WITH /*SALES_CTES*/
SELECT s.customer_id, s.store_id, s.sales_date, s.sales_person_id, s.total_cost,
       c.first_name, c.last_name, c.address, c.pincode, c.phone_number
FROM sales s JOIN customer_master c ON c.customer_id = s.customer_id
