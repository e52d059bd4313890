-- Products of each version beside those of the version it replaced.
WITH spans AS (SELECT * FROM {version_spans}
), p AS (
  SELECT subscription_id AS version_id, name, coalesce(sum(quantity), 0) AS quantity, coalesce(sum(mrr_no_discount), 0) AS gross
  FROM {plan_discounts} GROUP BY ALL
), linked AS (SELECT v.id, v.previous_version_id, v.subscription_id, v.start FROM spans v SEMI JOIN spans w ON w.id = v.previous_version_id
), now AS (SELECT l.id, p.* FROM linked l JOIN p ON p.version_id = l.id
), before AS (SELECT l.id, p.* FROM linked l JOIN p ON p.version_id = l.previous_version_id)
SELECT l.id, c.name, l.subscription_id, l.start, c.change, c.previous_quantity, c.quantity, c.previous_gross_mrr, c.gross_mrr
FROM linked l JOIN (
  SELECT coalesce(n.id, b.id) AS id, coalesce(n.name, b.name) AS name,
    CASE WHEN b.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'kept' END AS change,
    coalesce(b.quantity, 0) AS previous_quantity, coalesce(n.quantity, 0) AS quantity,
    coalesce(b.gross, 0) AS previous_gross_mrr, coalesce(n.gross, 0) AS gross_mrr
  FROM now n FULL JOIN before b ON b.id = n.id AND b.name = n.name) c ON c.id = l.id
