WITH /*SALES_CTES*/,
metrics AS (
    SELECT customer_id,
           CAST(DATE '2024-07-01' - max(sales_date) AS INTEGER) AS recency_days,
           count(DISTINCT sales_date) AS frequency,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS monetary
    FROM enriched
    WHERE sales_date IS NOT NULL AND total_cost IS NOT NULL
    GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM metrics),
ordered AS (
    SELECT m.*,
           row_number() OVER (ORDER BY recency_days) AS r_pos,
           row_number() OVER (ORDER BY frequency) AS f_pos,
           row_number() OVER (ORDER BY monetary) AS m_pos
    FROM metrics m
),
cuts AS (
    SELECT max(CASE WHEN r_pos = ceil(n / 3.0) THEN recency_days END) AS r1,
           max(CASE WHEN r_pos = ceil(2 * n / 3.0) THEN recency_days END) AS r2,
           max(CASE WHEN f_pos = ceil(n / 3.0) THEN frequency END) AS f1,
           max(CASE WHEN f_pos = ceil(2 * n / 3.0) THEN frequency END) AS f2,
           max(CASE WHEN m_pos = ceil(n / 3.0) THEN monetary END) AS m1,
           max(CASE WHEN m_pos = ceil(2 * n / 3.0) THEN monetary END) AS m2
    FROM ordered, n
),
scored AS (
    SELECT m.customer_id, m.recency_days, m.frequency, m.monetary,
           CAST(4 - CASE WHEN recency_days <= r1 THEN 1 WHEN recency_days <= r2 THEN 2 ELSE 3 END AS INTEGER) AS r_score,
           CAST(CASE WHEN frequency <= f1 THEN 1 WHEN frequency <= f2 THEN 2 ELSE 3 END AS INTEGER) AS f_score,
           CAST(CASE WHEN monetary <= m1 THEN 1 WHEN monetary <= m2 THEN 2 ELSE 3 END AS INTEGER) AS m_score
    FROM metrics m, cuts
)
SELECT *, CASE WHEN r_score + f_score + m_score >= 8 THEN 'high'
               WHEN r_score + f_score + m_score <= 4 THEN 'low' ELSE 'mid' END AS segment
FROM scored
