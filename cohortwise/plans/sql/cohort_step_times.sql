-- First-ever time of each step for users with a signup on a March 2025 UTC date.
SELECT user_id,
  min(CASE WHEN event_type = 20 THEN created_at END) AS event1_time,
  min(CASE WHEN event_type = 60 THEN created_at END) AS event2_time,
  min(CASE WHEN event_type = 44 THEN created_at END) AS event3_time,
  min(CASE WHEN event_type = 0 THEN created_at END) AS event4_time
FROM user_events
WHERE user_id IN (SELECT user_id FROM user_events WHERE event_type = 20 AND user_id IS NOT NULL
                  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
GROUP BY user_id
