WITH /*SALES_CTES*/,
landed AS (SELECT min(modified_at)::DATE AS first_landed, max(modified_at)::DATE AS last_landed FROM accepted),
periods AS (
    SELECT id AS store_id, greatest(first_landed, store_opening_date) AS start_day, last_landed AS end_day
    FROM store_master, landed
),
days AS (
    SELECT store_id, date_diff('day', start_day, end_day) + 1 AS length,
           unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS day
    FROM periods WHERE start_day <= end_day
),
sold AS (SELECT store_id, sales_date AS day, count(*) AS n FROM sales GROUP BY ALL),
counted AS (
    SELECT d.store_id, d.day, coalesce(s.n, 0) AS n, sum(coalesce(s.n, 0)) OVER (PARTITION BY d.store_id) / d.length AS daily
    FROM days d LEFT JOIN sold s ON s.store_id = d.store_id AND s.day = d.day
),
idle AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run FROM counted WHERE n = 0
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       CAST(any_value(daily) * count(*) AS DOUBLE) AS expected_sales
FROM idle GROUP BY store_id, run
