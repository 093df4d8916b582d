-- The rules that each set breaks as a plain insert.
WITH inserts AS (
    SELECT DISTINCT seq, store_key, payload, if(store_key LIKE 'session:%', 'user_sessions', 'model_edits') AS table_name
    FROM storage_calls
    WHERE op = 'set' AND (store_key LIKE 'session:%' OR (store_key LIKE 'model:%' AND len(string_split(store_key, ':')) = 4))
),
stored AS (
    SELECT 'session:' || session_token FROM user_sessions
    UNION SELECT concat_ws(':', 'model', username, lesson_id, model_name) FROM model_edits
)
SELECT seq, table_name, 'primary_key' AS broken_rule
FROM inserts
QUALIFY seq > min(seq) OVER (PARTITION BY store_key) OR store_key IN (FROM stored)
UNION ALL
SELECT seq, table_name, 'not_null'
FROM inserts
WHERE payload IS NULL OR (
    table_name = 'model_edits'
    AND ((CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END) ->> 'model_sql') IS NULL
)
UNION ALL
SELECT seq, table_name, 'valid_json' FROM inserts WHERE table_name = 'user_sessions' AND NOT json_valid(payload)
