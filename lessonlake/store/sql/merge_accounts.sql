-- Each account's first insert since its last delete, with the hash and email of its last set.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, payload, store_key[6:] AS rest,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set', 'delete') AND starts_with(store_key, 'user:')
),
timed AS (
    SELECT *, doc ->> 'created_at' AS sent,
           CASE WHEN NOT json_exists(doc, 'created_at') THEN ts
                WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?') AND sent >= '0001'
                THEN try_cast(sent AS TIMESTAMP) END AS moment,
           doc IS NOT NULL AND (sent IS NULL OR moment IS NOT NULL) AS sound
    FROM calls
),
history AS (
    SELECT *, '-1e30'::HUGEINT AS seq, false AS deleted FROM user_accounts
    UNION ALL
    SELECT doc ->> 'username', doc ->> 'password_hash', doc ->> 'email', doc ->> 'schema', moment, seq, false
    FROM timed
    WHERE op = 'set' AND sound
      AND json_exists(doc, 'created_at') AND list_count(doc ->> ['username', 'password_hash', 'email', 'schema']) = 4
    UNION ALL
    SELECT rest, NULL, NULL, NULL, NULL, seq, true FROM timed WHERE op = 'delete'
),
surviving AS (SELECT * FROM history QUALIFY NOT bool_or(deleted) OVER (PARTITION BY username ORDER BY seq DESC))
SELECT username, last(password_hash ORDER BY seq) AS password_hash, last(email ORDER BY seq) AS email,
       first(schema_name ORDER BY seq) AS schema_name, first(created_at ORDER BY seq) AS created_at
FROM surviving
GROUP BY username
