-- Each active account's lessons, ranked.
WITH grid AS (
    SELECT username, created_at, unnest((SELECT list(lesson_id) FROM lessons)) AS lesson_id,
           username IN (SELECT username FROM learner_progress WHERE lesson_progress > 0) AS has_progress
    FROM user_accounts
)
SELECT username, lesson_id, coalesce(stored.lesson_progress, 0) AS lesson_progress,
       (row_number() OVER (PARTITION BY username ORDER BY coalesce(stored.lesson_progress, 0) DESC, lesson_id))::INT AS lesson_rank,
       title[instr(title, ' ') + 1:] AS lesson_name,
       regexp_extract_all(title, '[^\s\pZ]+')[1] AS icon, regexp_extract_all(title, '[^\s\pZ]+')[2] AS short_name
FROM grid JOIN lessons USING (lesson_id) LEFT JOIN learner_progress AS stored USING (username, lesson_id)
WHERE has_progress
