-- The first reason for which each set or delete is refused.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, store_key, regexp_extract(store_key, '^(user|session|progress|model):', 1) AS kind,
           len(string_split(store_key, ':')) AS width,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set', 'delete')
),
timed AS (SELECT *, doc ->> if(kind IN ('user', 'session'), 'created_at', 'last_updated') AS sent FROM calls)
SELECT seq, ts, op, store_key,
       CASE WHEN coalesce(kind, '') = '' THEN 'unknown_kind'
            WHEN (kind = 'progress' AND width <> 3) OR (kind = 'model' AND width <> 4) THEN 'malformed_key'
            WHEN op = 'delete' THEN NULL
            WHEN doc IS NULL THEN 'not_an_object'
            WHEN kind = 'model' AND (doc ->> 'model_sql') IS NULL THEN 'missing_member'
            WHEN kind = 'user' AND NOT (
                json_exists(doc, 'created_at') AND list_count(doc ->> ['username', 'password_hash', 'email', 'schema']) = 4
            ) THEN 'missing_member'
            WHEN kind = 'progress' AND len(list_filter(
                json_extract(doc, ['lesson_progress', 'queries_run']),
                lambda number: json_type(number) <> 'NULL'
                               AND (json_type(number) NOT LIKE '%INT' OR try_cast(number::TEXT AS INT) IS NULL)
            )) > 0 THEN 'bad_number'
            WHEN sent IS NOT NULL AND NOT (
                regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
                AND sent >= '0001' AND try_cast(sent AS TIMESTAMP) IS NOT NULL
            ) THEN 'bad_time' END AS refusal
FROM timed
WHERE refusal IS NOT NULL
