-- Each session get against the last accepted change before it.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, payload, store_key[9:] AS rest,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('get', 'set', 'delete') AND starts_with(store_key, 'session:')
),
timed AS (
    SELECT *, doc ->> 'created_at' AS sent,
           CASE WHEN NOT json_exists(doc, 'created_at') THEN ts
                WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?') AND sent >= '0001'
                THEN try_cast(sent AS TIMESTAMP) END AS moment,
           doc IS NOT NULL AND (sent IS NULL OR moment IS NOT NULL) AS sound
    FROM calls
),
changes AS (SELECT * FROM timed WHERE op = 'delete' OR (op = 'set' AND sound)),
seen AS (
    SELECT gets.seq, gets.ts, gets.rest,
           coalesce(changes.op = 'set', session_token IS NOT NULL) AS present,
           CASE WHEN changes.op IS NULL THEN created_at WHEN changes.op = 'set' THEN moment END AS since
    FROM (SELECT * FROM calls WHERE op = 'get') AS gets
    ASOF LEFT JOIN changes ON gets.rest = changes.rest AND gets.seq > changes.seq
    LEFT JOIN user_sessions ON session_token = gets.rest
)
SELECT seq, rest AS session_token, since AS created_at,
       CASE WHEN NOT present THEN 'absent' WHEN ts - INTERVAL 1 DAY < since THEN 'live' ELSE 'expired' END AS verdict
FROM seen
