-- Log events (earliest delivery of each id) beside signup and workspace events reshaped from the user table.
SELECT user_id, event_type, created_at, 'log' AS source
FROM (SELECT id, user_id, event_type, created_at FROM user_events
      WHERE user_id IS NOT NULL AND event_type IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, user_id NULLS FIRST, event_type NULLS FIRST, created_at) = 1)
UNION ALL
SELECT user_id, 20, created_at, 'users' FROM app_users WHERE created_at IS NOT NULL
UNION ALL
SELECT user_id, 60, workspace_created_at, 'users' FROM app_users WHERE workspace_created_at IS NOT NULL
