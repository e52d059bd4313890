-- Codes in the log with no lookup row.
SELECT event_type, count(DISTINCT id) AS events, count(DISTINCT user_id) AS users,
  min(created_at) AS first_seen, max(created_at) AS last_seen
FROM user_events
WHERE event_type IS NOT NULL AND event_type NOT IN (SELECT enum FROM event_type_enum)
GROUP BY event_type
