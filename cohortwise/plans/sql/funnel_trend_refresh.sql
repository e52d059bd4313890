-- Funnel of the half year by exact event name with a 7-day window, by five periods of entry, rates as percentages.
WITH named AS (
  SELECT e.user_id, e.created_at, CAST(timezone('UTC', e.created_at) AS DATE) AS d, n.event_name
  FROM user_events e JOIN event_type_enum n ON n.enum = e.event_type WHERE e.user_id IS NOT NULL
), anchors AS (
  SELECT user_id, min(created_at) AS anchor, min(d) AS entry FROM named
  WHERE event_name = 'signup_completed' AND d BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY user_id
), users AS (
  SELECT a.user_id, a.entry, coalesce(bool_or(event_name = 'workspace_created'), false) AS s2,
    coalesce(bool_or(event_name = 'contacts_imported'), false) AS s3, coalesce(bool_or(event_name = 'message_sent'), false) AS s4
  FROM anchors a JOIN named e ON e.user_id = a.user_id AND e.created_at >= a.anchor AND e.d <= a.entry + 7
  WHERE a.entry < DATE '2025-06-23' GROUP BY a.user_id, a.entry
), counts AS (
  SELECT grain, CAST(CASE WHEN grain = 'date' THEN entry ELSE date_trunc(grain, entry) END AS DATE) AS period_start,
    count(*) AS c1, count_if(s2) AS c2, count_if(s2 AND s3) AS c3, count_if(s2 AND s3 AND s4) AS c4
  FROM (SELECT *, unnest(['date', 'week', 'month', 'quarter', 'year']) AS grain FROM users) GROUP BY ALL
), rates AS (
  SELECT *, [[c4, c1], [c3, c1], [c2, c1], [c3, c2], [c4, c2], [c4, c3]] AS pairs FROM counts
), texts AS (
  SELECT *, list_transform(pairs, lambda p: CASE WHEN p[2] > 0 THEN
    printf('%d.%02d%%', (p[1] * 20000 + p[2]) // (2 * p[2]) // 100, (p[1] * 20000 + p[2]) // (2 * p[2]) % 100) END) AS r FROM rates)
SELECT grain, period_start, c1 AS event_1_count, c2 AS event_2_count, c3 AS event_3_count, c4 AS event_4_count,
  r[1] AS conversion_rate1, r[2] AS conversion_rate2, r[3] AS conversion_rate3, r[4] AS conversion_rate4,
  r[5] AS conversion_rate5, r[6] AS conversion_rate6
FROM texts
