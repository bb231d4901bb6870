WITH RECURSIVE members AS (
    SELECT DISTINCT id, manager_id FROM sales_team WHERE id IS NOT NULL
),
walk(id, reached, next_manager, seen, depth, broken, cyclic, done) AS (
    SELECT id, id, manager_id, [id], 0, false, false, manager_id IS NULL FROM members
    UNION ALL
    SELECT w.id,
           CASE WHEN m.id IS NOT NULL AND NOT list_contains(w.seen, m.id) THEN m.id ELSE w.reached END,
           m.manager_id,
           CASE WHEN m.id IS NOT NULL AND NOT list_contains(w.seen, m.id) THEN list_append(w.seen, m.id) ELSE w.seen END,
           w.depth + CASE WHEN m.id IS NOT NULL AND NOT list_contains(w.seen, m.id) THEN 1 ELSE 0 END,
           m.id IS NULL,
           m.id IS NOT NULL AND list_contains(w.seen, m.id),
           m.id IS NULL OR list_contains(w.seen, m.id) OR m.manager_id IS NULL
    FROM walk w LEFT JOIN members m ON m.id = w.next_manager
    WHERE NOT w.done
)
SELECT id, reached AS top_id, CAST(depth AS INTEGER) AS depth, broken, cyclic FROM walk WHERE done
