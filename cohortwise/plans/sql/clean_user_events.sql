-- Usable events, one row per id (earliest delivery among usable rows), with their UTC date.
SELECT id, user_id, event_type, created_at, received_at, CAST(timezone('UTC', created_at) AS DATE) AS event_date
FROM user_events
WHERE event_type IS NOT NULL AND created_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND created_at <= received_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1
