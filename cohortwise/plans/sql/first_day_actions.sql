-- Conversion within 7 days of users who did each named action on their signup day, and of the rest.
WITH named AS (
  SELECT e.user_id, e.created_at, CAST(timezone('UTC', e.created_at) AS DATE) AS d, n.event_name
  FROM user_events e JOIN event_type_enum n ON n.enum = e.event_type WHERE e.user_id IS NOT NULL
), anchors AS (
  SELECT user_id, min(created_at) AS anchor, min(d) AS entry FROM named
  WHERE event_name = 'signup_completed' AND d BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY user_id
), users AS (
  SELECT a.user_id, a.anchor, a.entry, min(e.d) FILTER (event_name = 'workspace_created') AS d2,
    min(e.d) FILTER (event_name = 'contacts_imported') AS d3, min(e.d) FILTER (event_name = 'message_sent') AS d4
  FROM anchors a JOIN named e ON e.user_id = a.user_id AND e.created_at >= a.anchor AND e.d <= a.entry + 7
  WHERE a.entry <= DATE '2025-06-22' GROUP BY ALL
), counted AS (
  SELECT *, d2 IS NOT NULL AND d3 IS NOT NULL AND d4 IS NOT NULL AS converted FROM users
  WHERE NOT coalesce(d2 = entry AND d3 = entry AND d4 = entry, false)
), did AS (
  SELECT DISTINCT e.event_name, u.user_id, u.converted FROM counted u JOIN named e ON e.user_id = u.user_id AND e.d = u.entry AND e.created_at >= u.anchor
  WHERE e.event_name <> 'signup_completed'
), sums AS (
  SELECT event_name, count(*) AS users, count_if(converted) AS converted, (SELECT count(*) FROM counted) - count(*) AS other_users,
    (SELECT count_if(converted) FROM counted) - count_if(converted) AS other_converted FROM did GROUP BY event_name)
SELECT event_name, users, converted, converted / users AS conversion_rate, other_users, other_converted,
  other_converted / nullif(other_users, 0) AS other_conversion_rate
FROM sums
