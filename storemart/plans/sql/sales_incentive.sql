WITH /*SALES_CTES*/,
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY store_id, sales_month ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS rank
    FROM team_mart
)
SELECT store_id, sales_person_id, full_name, sales_month, total_sales, rank,
       CAST(CASE WHEN rank <= 1 AND total_sales IS NOT NULL THEN round(total_sales * 0.01, 2) ELSE 0 END AS DECIMAL(10, 2)) AS incentive
FROM ranked
