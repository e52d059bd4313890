-- Monthly funnel (first half of 2025, 7-day window), keeping months whose last day is over 7 days before 2025-06-30.
WITH funnel AS (
WITH ev AS (
  SELECT user_id, event_type, created_at, CAST(timezone('UTC', created_at) AS DATE) AS d
  FROM user_events WHERE user_id IS NOT NULL AND event_type IN (20, 60, 44, 0)
), anchors AS (
  SELECT user_id, min(created_at) AS anchor FROM ev
  WHERE event_type = 20
    AND created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'
  GROUP BY user_id
)
SELECT a.user_id, a.anchor AS event1_time,
  min(CASE WHEN e.event_type = 60 THEN e.created_at END) AS event2_time,
  min(CASE WHEN e.event_type = 44 THEN e.created_at END) AS event3_time,
  min(CASE WHEN e.event_type = 0 THEN e.created_at END) AS event4_time
FROM anchors a LEFT JOIN ev e
  ON e.user_id = a.user_id AND e.created_at >= a.anchor
 AND date_diff('day', CAST(timezone('UTC', a.anchor) AS DATE), e.d) <= 7
GROUP BY a.user_id, a.anchor
), counts AS (
SELECT CAST(date_trunc('month', CAST(timezone('UTC', event1_time) AS DATE)) AS DATE) AS entry_month,
  count(*) FILTER (WHERE event1_time IS NOT NULL) AS event_1_count,
  count(*) FILTER (WHERE event1_time IS NOT NULL AND event2_time IS NOT NULL) AS event_2_count,
  count(*) FILTER (WHERE event1_time IS NOT NULL AND event2_time IS NOT NULL AND event3_time IS NOT NULL) AS event_3_count,
  count(*) FILTER (WHERE event1_time IS NOT NULL AND event2_time IS NOT NULL AND event3_time IS NOT NULL AND event4_time IS NOT NULL) AS event_4_count
FROM funnel GROUP BY ALL
)
SELECT entry_month, event_1_count, event_2_count, event_3_count, event_4_count,
  CASE WHEN event_1_count > 0 THEN event_4_count / event_1_count END AS conversion_rate1,
  CASE WHEN event_1_count > 0 THEN event_3_count / event_1_count END AS conversion_rate2,
  CASE WHEN event_1_count > 0 THEN event_2_count / event_1_count END AS conversion_rate3,
  CASE WHEN event_2_count > 0 THEN event_3_count / event_2_count END AS conversion_rate4,
  CASE WHEN event_2_count > 0 THEN event_4_count / event_2_count END AS conversion_rate5,
  CASE WHEN event_3_count > 0 THEN event_4_count / event_3_count END AS conversion_rate6
FROM counts
WHERE date_diff('day', CAST(last_day(entry_month) AS DATE), DATE '2025-06-30') > 7
