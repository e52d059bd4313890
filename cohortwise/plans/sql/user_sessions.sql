-- Runs of a user's clean events with pauses of at most 30 minutes.
WITH e AS (
  SELECT user_id, created_at, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS previous FROM {clean_user_events} WHERE user_id IS NOT NULL
), n AS (
  SELECT *, sum(CASE WHEN created_at - previous <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY created_at, previous NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session_number FROM e)
SELECT user_id, CAST(session_number AS INT) AS session_number, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events
FROM n GROUP BY ALL
