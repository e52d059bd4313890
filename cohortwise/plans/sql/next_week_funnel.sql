-- Steps taken 1 to 7 days after a signup on a working day of March 2025, by users seen again on those days.
WITH ev AS (
  SELECT e.user_id, e.created_at, CAST(timezone('UTC', e.created_at) AS DATE) AS d, n.event_name
  FROM user_events e LEFT JOIN event_type_enum n ON n.enum = e.event_type WHERE e.user_id IS NOT NULL
), anchors AS (
  SELECT user_id, min(created_at) AS event1_time, min(d) AS entry FROM ev
  WHERE event_name = 'signup_completed' AND d BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND isodow(d) <= 5 GROUP BY user_id
)
SELECT a.user_id, a.event1_time, min(e.created_at) FILTER (event_name = 'workspace_created') AS event2_time,
  min(e.created_at) FILTER (event_name = 'contacts_imported') AS event3_time,
  min(e.created_at) FILTER (event_name = 'message_sent') AS event4_time, DATE '2025-04-01' - a.entry NOT BETWEEN 1 AND 7 AS past_window
FROM anchors a JOIN ev e ON e.user_id = a.user_id AND e.d - a.entry BETWEEN 1 AND 7
GROUP BY a.user_id, a.event1_time, a.entry
