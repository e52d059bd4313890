-- Counts and rates of the March funnel by plan tier without regard to case and surrounding white space.
WITH tiers AS (
  SELECT user_id, min(nullif(lower(regexp_replace(plan_tier, '^\s+|\s+$', '', 'g')), '')) AS plan_tier FROM app_users GROUP BY user_id
), c AS (
  SELECT t.plan_tier, count(*) AS c1, count(event2_time) AS c2, count_if(event2_time IS NOT NULL AND event3_time IS NOT NULL) AS c3,
    count_if(event2_time IS NOT NULL AND event3_time IS NOT NULL AND event4_time IS NOT NULL) AS c4
  FROM {named_event_funnel} f LEFT JOIN tiers t USING (user_id) GROUP BY t.plan_tier)
SELECT plan_tier, c1 AS event_1_count, c2 AS event_2_count, c3 AS event_3_count, c4 AS event_4_count,
  c4 / nullif(c1, 0) AS conversion_rate1, c3 / nullif(c1, 0) AS conversion_rate2, c2 / nullif(c1, 0) AS conversion_rate3,
  c3 / nullif(c2, 0) AS conversion_rate4, c4 / nullif(c2, 0) AS conversion_rate5, c4 / nullif(c3, 0) AS conversion_rate6
FROM c
