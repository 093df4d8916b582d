-- The stored texts, overlaid by each key's last accepted save.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, payload, string_split(store_key, ':') AS part,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set') AND starts_with(store_key, 'model:') AND len(string_split(store_key, ':')) = 4
),
timed AS (
    SELECT *, doc ->> 'last_updated' AS sent,
           CASE WHEN NOT json_exists(doc, 'last_updated') THEN ts
                WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?') AND sent >= '0001'
                THEN try_cast(sent AS TIMESTAMP) END AS moment,
           doc IS NOT NULL AND (sent IS NULL OR moment IS NOT NULL) AS sound
    FROM calls
),
saves AS (
    SELECT part[2] AS username, part[3] AS lesson_id, part[4] AS model_name, seq,
           doc ->> 'model_sql' AS model_sql, moment AS last_updated
    FROM timed
    WHERE sound AND model_sql IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY part)
)
SELECT * FROM model_edits ANTI JOIN saves USING (username, lesson_id, model_name)
UNION ALL
SELECT * EXCLUDE (seq) FROM saves
