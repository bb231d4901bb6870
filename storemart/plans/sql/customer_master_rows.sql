SELECT customer_id, first_name, last_name, address, pincode, phone_number, customer_joining_date
FROM customer_master
