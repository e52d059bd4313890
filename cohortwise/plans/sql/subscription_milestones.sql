-- First product addition, renewal and cancellation within 730 days of each subscription's start.
WITH live AS (SELECT * FROM billing_subscription WHERE coalesce(is_deleted, false) = false
), starts AS (SELECT original_id, min(contract_effective_date) AS started_on FROM live WHERE version = 1 GROUP BY original_id
), changes AS (
  SELECT v.original_id, a.type, a.effective_date AS d FROM billing_amendment a JOIN live v ON v.id = a.subscription_id
  WHERE a.status = 'Completed' OR a.status IS NULL)
SELECT s.original_id AS subscription_id, s.started_on, min(d) FILTER (type = 'NewProduct') AS product_added_on,
  min(d) FILTER (type = 'Renewal') AS renewed_on, min(d) FILTER (type = 'Cancellation') AS cancelled_on
FROM starts s LEFT JOIN changes c ON c.original_id = s.original_id AND c.d - s.started_on BETWEEN 0 AND 730
GROUP BY s.original_id, s.started_on
