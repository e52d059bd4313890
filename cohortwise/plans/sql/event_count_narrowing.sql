-- Row counts under narrowing filters.
SELECT
  (SELECT count(*) FROM user_events) AS all_events,
  (SELECT count(*) FROM user_events WHERE event_type IN (20, 60, 44, 0)) AS funnel_events,
  (SELECT count(*) FROM user_events WHERE event_type IN (20, 60, 44, 0)
     AND user_id IN (SELECT user_id FROM user_events WHERE event_type = 20)) AS funnel_events_of_signups,
  (SELECT count(*) FROM user_events WHERE event_type IN (20, 60, 44, 0)
     AND user_id IN (SELECT user_id FROM user_events WHERE event_type = 20
                     AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'))
     AS funnel_events_of_cohort
