-- Each get against the rows that a key can name.
WITH entries (store_key, value_text, moment) AS (
    SELECT 'user:' || username, email, created_at FROM user_accounts
    UNION ALL
    SELECT 'session:' || session_token, session_data, created_at FROM user_sessions
    UNION ALL
    SELECT concat_ws(':', 'progress', username, lesson_id), completed_steps, last_updated
    FROM learner_progress WHERE NOT contains(username || lesson_id, ':')
    UNION ALL
    SELECT concat_ws(':', 'model', username, lesson_id, model_name), model_sql, last_updated
    FROM model_edits WHERE NOT contains(username || lesson_id || model_name, ':')
)
SELECT seq, entries.store_key IS NOT NULL AS found, value_text, moment::TEXT AS time_text
FROM (SELECT DISTINCT seq, store_key FROM storage_calls WHERE op = 'get') AS gets
LEFT JOIN entries ON gets.store_key = entries.store_key
