-- Each get and listing, against the stretches of the log over which each row existed.
WITH calls AS (
    SELECT DISTINCT seq, op, store_key, payload, nullif(regexp_extract(store_key, '^(user|session|progress|model):', 1), '') AS kind,
           len(string_split(store_key, ':')) AS width,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
),
routed AS (
    SELECT seq, op, kind, if(kind = 'user' AND op = 'set', 'user:' || (doc ->> 'username'), store_key) AS row_key,
           CASE kind WHEN 'user' THEN doc ->> 'email' WHEN 'session' THEN payload
                     WHEN 'progress' THEN if(json_exists(doc, 'lesson_progress'), doc ->> 'lesson_progress', '0')
                     ELSE doc ->> 'model_sql' END AS value,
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
stored (row_key, value) AS (
    SELECT 'user:' || username, email FROM user_accounts
    UNION SELECT 'session:' || session_token, session_data FROM user_sessions
    UNION SELECT concat_ws(':', 'progress', username, lesson_id), lesson_progress::VARCHAR FROM learner_progress
    UNION SELECT concat_ws(':', 'model', username, lesson_id, model_name), model_sql FROM model_edits
),
writes AS (
    SELECT row_key, value, '-1e30'::HUGEINT AS since, true AS present FROM stored
    UNION ALL
    SELECT row_key, value, seq, op = 'set' FROM routed WHERE (op = 'set' AND sound) OR (op = 'delete' AND kind <> 'model')
),
stretches AS (
    SELECT *, lead(since, 1, '1e30'::HUGEINT) OVER (PARTITION BY row_key ORDER BY since) AS till FROM writes QUALIFY present
),
progress_keys (row_key, username, lesson_id) AS (
    SELECT concat_ws(':', 'progress', username, lesson_id), username, lesson_id FROM learner_progress
    UNION SELECT row_key, split_part(row_key, ':', 2), split_part(row_key, ':', 3) FROM routed WHERE kind = 'progress'
),
asked AS (
    SELECT seq, op, row_key, NULL AS lesson_id FROM routed WHERE op = 'get'
    UNION ALL
    SELECT seq, op, row_key, lesson_id FROM calls JOIN progress_keys ON username = rtrim(store_key[10:], ':')
    WHERE op = 'list' AND kind = 'progress'
),
found AS (
    SELECT seq, count(*) AS rows_found, if(op = 'get', max(value), string_agg(lesson_id, ',' ORDER BY lesson_id)) AS value_text
    FROM asked JOIN stretches USING (row_key)
    WHERE since < seq AND seq < till
    GROUP BY seq, op
)
SELECT seq, op, coalesce(rows_found, 0) AS rows_found, value_text
FROM calls LEFT JOIN found USING (seq)
WHERE op IN ('get', 'list')
