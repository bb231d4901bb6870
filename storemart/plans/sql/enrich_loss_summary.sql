WITH /*SALES_CTES*/,
flagged AS (
    SELECT s.total_cost,
           CASE WHEN c.customer_id IS NULL THEN 'customer'
                WHEN st.id IS NULL THEN 'store'
                WHEN t.id IS NULL THEN 'sales_person'
                ELSE 'kept' END AS outcome
    FROM sales s
    LEFT JOIN customer_master c ON c.customer_id = s.customer_id
    LEFT JOIN store_master st ON st.id = s.store_id
    LEFT JOIN sales_team t ON t.id = s.sales_person_id
)
SELECT outcome, count(*) AS n_rows, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost FROM flagged GROUP BY outcome
