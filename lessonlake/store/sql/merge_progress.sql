-- The progress records as each key's last accepted change leaves them.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, payload, string_split(store_key, ':') AS part,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set', 'delete') AND starts_with(store_key, 'progress:') AND len(string_split(store_key, ':')) = 3
),
timed AS (
    SELECT *, doc ->> 'last_updated' AS sent,
           CASE WHEN NOT json_exists(doc, 'last_updated') THEN ts
                WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?') AND sent >= '0001'
                THEN try_cast(sent AS TIMESTAMP) END AS moment,
           doc IS NOT NULL AND (sent IS NULL OR moment IS NOT NULL) AS sound
    FROM calls
),
deciding AS (
    SELECT *, part[2] AS username, part[3] AS lesson_id
    FROM timed
    WHERE op = 'delete' OR (
        sound
        AND ((doc ->> 'lesson_progress') IS NULL OR (json_type(doc, 'lesson_progress') LIKE '%INT' AND try_cast(doc ->> 'lesson_progress' AS INT) IS NOT NULL))
        AND ((doc ->> 'queries_run') IS NULL OR (json_type(doc, 'queries_run') LIKE '%INT' AND try_cast(doc ->> 'queries_run' AS INT) IS NOT NULL))
    )
    QUALIFY seq = max(seq) OVER (PARTITION BY part)
),
stored AS (
    SELECT * REPLACE (
        coalesce(CASE WHEN json_valid(completed_steps) AND regexp_matches(completed_steps, '^\s*\[') THEN completed_steps::JSON ->> '$[*]' END, []) AS completed_steps,
        coalesce(CASE WHEN json_valid(models_executed) AND regexp_matches(models_executed, '^\s*\[') THEN models_executed::JSON ->> '$[*]' END, []) AS models_executed
    )
    FROM learner_progress
)
SELECT * FROM stored ANTI JOIN deciding USING (username, lesson_id)
UNION ALL
SELECT username, lesson_id, if(json_exists(doc, 'lesson_progress'), try_cast(doc ->> 'lesson_progress' AS INT), 0),
       doc ->> '$.completed_steps[*]', doc ->> '$.models_executed[*]',
       if(json_exists(doc, 'queries_run'), try_cast(doc ->> 'queries_run' AS INT), 0), moment
FROM deciding
WHERE op = 'set'
