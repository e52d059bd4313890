-- Order of versions sharing a start day, and of repeated rows of one version.
WITH r AS (
  SELECT DISTINCT v.id, v.original_id AS subscription_id, v.version, v.status,
    coalesce(a1.effective_date, v.contract_effective_date) AS start,
    a1.type AS start_amendment_type, a2.effective_date AS "end", a2.type AS end_amendment_type
  FROM billing_subscription v
  LEFT JOIN billing_amendment a1 ON a1.subscription_id = v.previous_subscription_id
  LEFT JOIN billing_amendment a2 ON a2.subscription_id = v.id
  WHERE coalesce(v.is_deleted, false) = false
    AND (a1.status IS NULL OR a1.status = 'Completed')
    AND (a2.status IS NULL OR a2.status = 'Completed')
)
SELECT id, subscription_id, start, start_amendment_type, "end", end_amendment_type,
  CAST(row_number() OVER (PARTITION BY subscription_id, start ORDER BY status COLLATE "binary" ASC NULLS LAST,
    version DESC NULLS LAST, id COLLATE "binary" NULLS LAST, "end" NULLS LAST,
    start_amendment_type COLLATE "binary" NULLS LAST, end_amendment_type COLLATE "binary" NULLS LAST) AS INTEGER)
    AS version_date_rank,
  CAST(row_number() OVER (PARTITION BY id ORDER BY status COLLATE "binary" ASC NULLS LAST,
    version DESC NULLS LAST, id COLLATE "binary" NULLS LAST, "end" NULLS LAST,
    start_amendment_type COLLATE "binary" NULLS LAST, end_amendment_type COLLATE "binary" NULLS LAST,
    start NULLS LAST) AS INTEGER) AS version_rank
FROM r
