-- Funnel with steps chosen by exact event name, entry UTC dates 2025-03-01..31, 3-day window.
WITH named AS (
  SELECT e.user_id, e.created_at, CAST(timezone('UTC', e.created_at) AS DATE) AS d, n.event_name
  FROM user_events e JOIN event_type_enum n ON n.enum = e.event_type
  WHERE e.user_id IS NOT NULL
), anchors AS (
  SELECT user_id, min(created_at) AS anchor FROM named
  WHERE event_name = 'signup_completed' AND d BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
  GROUP BY user_id
)
SELECT a.user_id, a.anchor AS event1_time,
  min(CASE WHEN e.event_name = 'workspace_created' THEN e.created_at END) AS event2_time,
  min(CASE WHEN e.event_name = 'contacts_imported' THEN e.created_at END) AS event3_time,
  min(CASE WHEN e.event_name = 'message_sent' THEN e.created_at END) AS event4_time
FROM anchors a LEFT JOIN named e
  ON e.user_id = a.user_id AND e.created_at >= a.anchor
 AND date_diff('day', CAST(timezone('UTC', a.anchor) AS DATE), e.d) <= 3
GROUP BY a.user_id, a.anchor
