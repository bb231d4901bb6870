WITH /*SALES_CTES*/
SELECT s.*,
       CASE WHEN c.customer_id IS NULL THEN 'customer'
            WHEN st.id IS NULL THEN 'store'
            ELSE 'sales_person' END AS reason
FROM sales s
LEFT JOIN customer_master c ON c.customer_id = s.customer_id
LEFT JOIN store_master st ON st.id = s.store_id
LEFT JOIN sales_team t ON t.id = s.sales_person_id
WHERE c.customer_id IS NULL OR st.id IS NULL OR t.id IS NULL
