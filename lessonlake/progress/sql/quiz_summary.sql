-- The quiz figures in each key's last save.
WITH calls AS (
    SELECT DISTINCT seq, ts, op, payload, string_split(store_key, ':') AS part,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM storage_calls
    WHERE op IN ('set') AND starts_with(store_key, 'progress:') AND len(string_split(store_key, ':')) = 3
),
saves AS (
    SELECT part[2] AS username, part[3] AS lesson_id, doc
    FROM calls
    WHERE doc IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY part)
)
SELECT username, lesson_id, coalesce(list_sum(list_transform(quiz, lambda question: question.points)), 0)::BIGINT AS points_available,
       coalesce(CASE WHEN json_type(doc, 'quiz_score') LIKE '%INT' THEN try_cast(doc ->> 'quiz_score' AS INT) END, 0) AS quiz_score,
       len(list_filter(json_extract(doc, '$.quiz_answers.*.correct'), lambda mark: mark::TEXT = 'true'))::INT AS questions_correct
FROM saves LEFT JOIN lessons USING (lesson_id)
