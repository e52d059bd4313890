-- Data-quality counts over the stored event rows.
SELECT 'repeated_id' AS "check", (SELECT count(*) - count(DISTINCT id) FROM user_events) AS rows
UNION ALL SELECT 'null_user', (SELECT count(*) FROM user_events WHERE user_id IS NULL)
UNION ALL SELECT 'null_type', (SELECT count(*) FROM user_events WHERE event_type IS NULL)
UNION ALL SELECT 'unknown_type', (SELECT count(*) FROM user_events WHERE event_type IS NOT NULL
                                  AND event_type NOT IN (SELECT enum FROM event_type_enum))
UNION ALL SELECT 'clock_before_2000', (SELECT count(*) FROM user_events WHERE created_at < TIMESTAMPTZ '2000-01-01 00:00:00+00')
UNION ALL SELECT 'clock_after_received', (SELECT count(*) FROM user_events WHERE created_at > received_at)
UNION ALL SELECT 'late_over_1h', (SELECT count(*) FROM user_events WHERE received_at - created_at > INTERVAL 1 HOUR)
