WITH /*SALES_CTES*/,
pairs AS (
    SELECT r.file_path, 'customer_id' AS column_name, r.customer_id IS NOT NULL AND c.customer_id IS NULL AS failed
    FROM raw r JOIN conformed c USING (file_path, line_no)
    UNION ALL SELECT r.file_path, 'store_id', r.store_id IS NOT NULL AND c.store_id IS NULL FROM raw r JOIN conformed c USING (file_path, line_no)
    UNION ALL SELECT r.file_path, 'sales_date', r.sales_date IS NOT NULL AND c.sales_date IS NULL FROM raw r JOIN conformed c USING (file_path, line_no)
    UNION ALL SELECT r.file_path, 'sales_person_id', r.sales_person_id IS NOT NULL AND c.sales_person_id IS NULL FROM raw r JOIN conformed c USING (file_path, line_no)
    UNION ALL SELECT r.file_path, 'price', r.price IS NOT NULL AND c.price IS NULL FROM raw r JOIN conformed c USING (file_path, line_no)
    UNION ALL SELECT r.file_path, 'quantity', r.quantity IS NOT NULL AND c.quantity IS NULL FROM raw r JOIN conformed c USING (file_path, line_no)
    UNION ALL SELECT r.file_path, 'total_cost', r.total_cost IS NOT NULL AND c.total_cost IS NULL FROM raw r JOIN conformed c USING (file_path, line_no)
)
SELECT file_path, column_name, count(*) AS failures FROM pairs WHERE failed GROUP BY file_path, column_name
