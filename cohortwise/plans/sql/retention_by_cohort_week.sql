-- Share of each signup week's users with any event in each following complete week of the half year.
WITH ev AS (
  SELECT user_id, event_type, CAST(timezone('UTC', created_at) AS DATE) AS d FROM user_events WHERE user_id IS NOT NULL
), cohorts AS (
  SELECT user_id, CAST(date_trunc('week', min(d)) AS DATE) AS cohort_week FROM ev
  WHERE event_type = 20 AND d BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY user_id
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
), weeks AS (SELECT CAST(range AS DATE) AS week FROM range(DATE '2024-12-30', DATE '2025-06-24', INTERVAL 7 DAY)
), active AS (
  SELECT c.cohort_week, CAST(date_trunc('week', e.d) AS DATE) AS week, count(DISTINCT e.user_id) AS active_users
  FROM cohorts c JOIN ev e USING (user_id) GROUP BY ALL)
SELECT s.cohort_week, CAST(date_diff('day', s.cohort_week, w.week) // 7 AS INT) AS week_number, s.cohort_users,
  coalesce(a.active_users, 0) AS active_users, coalesce(a.active_users, 0) / s.cohort_users AS retention
FROM sizes s JOIN weeks w ON w.week > s.cohort_week
LEFT JOIN active a ON a.cohort_week = s.cohort_week AND a.week = w.week
