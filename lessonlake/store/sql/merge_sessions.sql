-- The sessions as each token's last accepted change leaves them.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, payload, store_key[9:] AS rest,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set', 'delete') AND starts_with(store_key, 'session:')
),
timed AS (
    SELECT *, doc ->> 'created_at' AS sent,
           CASE WHEN NOT json_exists(doc, 'created_at') THEN ts
                WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?') AND sent >= '0001'
                THEN try_cast(sent AS TIMESTAMP) END AS moment,
           doc IS NOT NULL AND (sent IS NULL OR moment IS NOT NULL) AS sound
    FROM calls
),
deciding AS (
    SELECT * FROM timed WHERE op = 'delete' OR sound QUALIFY seq = max(seq) OVER (PARTITION BY rest)
),
sessions AS (
    SELECT * FROM user_sessions WHERE session_token NOT IN (SELECT rest FROM deciding)
    UNION ALL
    SELECT rest, payload, moment FROM deciding WHERE op = 'set'
)
SELECT * FROM sessions
