-- Live versions with opening and closing amendments; an uncompleted amendment removes its combination.
SELECT DISTINCT v.id, v.previous_subscription_id AS previous_version_id, v.original_id AS subscription_id,
  v.version, v.status, coalesce(a1.effective_date, v.contract_effective_date) AS start,
  a1.type AS start_amendment_type, a2.effective_date AS "end", a2.type AS end_amendment_type
FROM billing_subscription v
LEFT JOIN billing_amendment a1 ON a1.subscription_id = v.previous_subscription_id
LEFT JOIN billing_amendment a2 ON a2.subscription_id = v.id
WHERE coalesce(v.is_deleted, false) = false
  AND (a1.status IS NULL OR a1.status = 'Completed')
  AND (a2.status IS NULL OR a2.status = 'Completed')
