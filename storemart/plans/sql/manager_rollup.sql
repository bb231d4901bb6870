WITH RECURSIVE /*SALES_CTES*/,
members AS (SELECT DISTINCT id, manager_id FROM sales_team WHERE id IS NOT NULL),
walk(id, reached, next_manager, seen, done) AS (
    SELECT id, id, manager_id, [id], manager_id IS NULL FROM members
    UNION ALL
    SELECT w.id, m.id, m.manager_id, list_append(w.seen, m.id), m.manager_id IS NULL
    FROM walk w JOIN members m ON m.id = w.next_manager
    WHERE NOT w.done AND NOT list_contains(w.seen, m.id)
),
pairs AS (SELECT DISTINCT reached AS ancestor, id AS member FROM walk WHERE reached <> id),
own AS (
    SELECT m.id, CAST(coalesce(sum(e.total_cost), 0) AS DECIMAL(18, 2)) AS own_sales
    FROM members m LEFT JOIN enriched e ON e.sales_person_id = m.id GROUP BY m.id
)
SELECT o.id, o.own_sales, CAST(count(p.member) AS BIGINT) AS n_reports,
       CAST(o.own_sales + coalesce(sum(r.own_sales), 0) AS DECIMAL(18, 2)) AS team_sales
FROM own o LEFT JOIN pairs p ON p.ancestor = o.id LEFT JOIN own r ON r.id = p.member
GROUP BY o.id, o.own_sales
