-- The keys that no logged delete names.
WITH deleted AS (SELECT store_key FROM storage_calls WHERE op = 'delete' AND store_key IS NOT NULL)
SELECT 'user_accounts' AS table_name, username AS first_key, NULL::TEXT AS second_key
FROM user_accounts WHERE 'user:' || username NOT IN (FROM deleted)
UNION ALL
SELECT 'user_sessions', session_token, NULL FROM user_sessions WHERE 'session:' || session_token NOT IN (FROM deleted)
UNION ALL
SELECT 'learner_progress', username, lesson_id
FROM learner_progress
WHERE contains(username || lesson_id, ':') OR concat_ws(':', 'progress', username, lesson_id) NOT IN (FROM deleted)
