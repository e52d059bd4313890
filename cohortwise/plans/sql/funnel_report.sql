-- Named funnel counts and rates by entry week (Monday) and whether the 3-day window closed by 2025-03-20.
WITH funnel AS (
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
), counts AS (
SELECT CAST(date_trunc('week', CAST(timezone('UTC', event1_time) AS DATE)) AS DATE) AS entry_week,
  date_diff('day', CAST(timezone('UTC', event1_time) AS DATE), DATE '2025-03-20') > 3 AS past_window,
  count(*) FILTER (WHERE event1_time IS NOT NULL) AS event_1_count,
  count(*) FILTER (WHERE event1_time IS NOT NULL AND event2_time IS NOT NULL) AS event_2_count,
  count(*) FILTER (WHERE event1_time IS NOT NULL AND event2_time IS NOT NULL AND event3_time IS NOT NULL) AS event_3_count,
  count(*) FILTER (WHERE event1_time IS NOT NULL AND event2_time IS NOT NULL AND event3_time IS NOT NULL AND event4_time IS NOT NULL) AS event_4_count
FROM funnel GROUP BY ALL
)
SELECT entry_week, past_window, event_1_count, event_2_count, event_3_count, event_4_count,
  CASE WHEN event_1_count > 0 THEN event_4_count / event_1_count END AS conversion_rate1,
  CASE WHEN event_1_count > 0 THEN event_3_count / event_1_count END AS conversion_rate2,
  CASE WHEN event_1_count > 0 THEN event_2_count / event_1_count END AS conversion_rate3,
  CASE WHEN event_2_count > 0 THEN event_3_count / event_2_count END AS conversion_rate4,
  CASE WHEN event_2_count > 0 THEN event_4_count / event_2_count END AS conversion_rate5,
  CASE WHEN event_3_count > 0 THEN event_4_count / event_3_count END AS conversion_rate6
FROM counts
