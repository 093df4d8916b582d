-- What each routed set and delete does, given the last change to its key before it.
WITH calls AS (
    SELECT DISTINCT seq, op, store_key, nullif(regexp_extract(store_key, '^(user|session|progress|model):', 1), '') AS kind,
           len(string_split(store_key, ':')) AS width,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set', 'delete')
),
routed AS (
    SELECT seq, op, kind, if(kind = 'user' AND op = 'set', 'user:' || (doc ->> 'username'), store_key) AS row_key,
           doc ->> if(kind IN ('user', 'session'), 'created_at', 'last_updated') AS sent,
           doc IS NOT NULL
           AND (sent IS NULL OR (
               regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
               AND sent >= '0001' AND try_cast(sent AS TIMESTAMP) IS NOT NULL))
           AND CASE kind
               WHEN 'user' THEN json_exists(doc, 'created_at') AND list_count(doc ->> ['username', 'password_hash', 'email', 'schema']) = 4
               WHEN 'model' THEN (doc ->> 'model_sql') IS NOT NULL
               WHEN 'progress' THEN
                   ((doc ->> 'lesson_progress') IS NULL OR (json_type(doc, 'lesson_progress') LIKE '%INT' AND try_cast(doc ->> 'lesson_progress' AS INT) IS NOT NULL))
                   AND ((doc ->> 'queries_run') IS NULL OR (json_type(doc, 'queries_run') LIKE '%INT' AND try_cast(doc ->> 'queries_run' AS INT) IS NOT NULL))
               ELSE true END AS sound
    FROM calls
    WHERE kind IN ('user', 'session') OR (kind = 'progress' AND width = 3) OR (kind = 'model' AND width = 4)
),
stored (row_key) AS (
    SELECT 'user:' || username FROM user_accounts
    UNION SELECT 'session:' || session_token FROM user_sessions
    UNION SELECT concat_ws(':', 'progress', username, lesson_id) FROM learner_progress
    UNION SELECT concat_ws(':', 'model', username, lesson_id, model_name) FROM model_edits
),
replayed AS (
    SELECT *, coalesce(
        lag(CASE WHEN op = 'set' AND sound THEN true WHEN op = 'delete' AND kind <> 'model' THEN false END IGNORE NULLS)
            OVER (PARTITION BY row_key ORDER BY seq),
        row_key IN (SELECT row_key FROM stored)
    ) AS present
    FROM routed
)
SELECT seq,
       CASE kind WHEN 'user' THEN 'user_accounts' WHEN 'session' THEN 'user_sessions'
                 WHEN 'progress' THEN 'learner_progress' ELSE 'model_edits' END AS table_name,
       CASE WHEN op = 'delete' THEN if(present AND kind <> 'model', 'deleted', 'no_effect')
            WHEN NOT sound THEN 'refused' WHEN present THEN 'updated' ELSE 'inserted' END AS outcome
FROM replayed
