-- Walk each version's predecessor links to the start of its chain.
WITH RECURSIVE walk(id, cur, hops, visited) AS (
  SELECT id, id, 0, [id] FROM billing_subscription
  UNION ALL
  SELECT w.id, p.id, w.hops + 1, list_append(w.visited, p.id)
  FROM walk w JOIN billing_subscription c ON c.id = w.cur
  JOIN billing_subscription p ON p.id = c.previous_subscription_id
  WHERE NOT list_contains(w.visited, p.id)
), last AS (
  SELECT id, arg_max(cur, hops) AS root, max(hops) AS hops FROM walk GROUP BY id
)
SELECT l.id, l.root AS root_id, CAST(l.hops AS INTEGER) AS hops,
  (r.previous_subscription_id IS NOT NULL
     AND r.previous_subscription_id NOT IN (SELECT id FROM billing_subscription)) AS broken,
  l.root = s.original_id AS matches_original
FROM last l JOIN billing_subscription s ON s.id = l.id JOIN billing_subscription r ON r.id = l.root
