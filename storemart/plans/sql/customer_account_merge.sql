WITH RECURSIVE /*SALES_CTES*/,
digits AS (
    SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
           [lower(trim(first_name)), lower(trim(last_name)), lower(trim(address))] AS name
    FROM customer_master WHERE customer_id <> 1
),
identities AS (
    SELECT customer_id, [right(phone, 10)] AS identity FROM digits WHERE length(phone) >= 10
    UNION ALL
    SELECT customer_id, name FROM digits WHERE name[1] <> '' AND name[2] <> '' AND name[3] <> ''
),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM identities x JOIN identities y USING (identity)),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
persons AS (
    SELECT c.customer_id, coalesce(min(r.b), c.customer_id) AS person_id
    FROM customer_master c LEFT JOIN reach r ON r.a = c.customer_id GROUP BY c.customer_id
),
spent AS (SELECT customer_id, sum(total_cost) AS total FROM enriched GROUP BY customer_id)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS n_accounts,
       CAST(coalesce(total, 0) AS DECIMAL(38, 2)) AS account_total,
       CAST(sum(coalesce(total, 0)) OVER (PARTITION BY person_id) AS DECIMAL(38, 2)) AS person_total
FROM persons LEFT JOIN spent USING (customer_id)
