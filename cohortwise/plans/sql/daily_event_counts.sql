-- Distinct events and users per UTC day and code in the first half of 2025, with names.
WITH c AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS event_date, event_type,
    count(DISTINCT id) AS events, count(DISTINCT user_id) AS users
  FROM user_events
  WHERE event_type IS NOT NULL
    AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY ALL
)
SELECT c.event_date, c.event_type, n.event_name, c.events, c.users
FROM c LEFT JOIN event_type_enum n ON n.enum = c.event_type
