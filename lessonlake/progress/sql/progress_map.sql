-- Each learner's records, in lesson order.
WITH stored AS (
    SELECT * REPLACE (
        coalesce(CASE WHEN json_valid(completed_steps) AND regexp_matches(completed_steps, '^\s*\[') THEN completed_steps::JSON ->> '$[*]' END, []) AS completed_steps,
        coalesce(CASE WHEN json_valid(models_executed) AND regexp_matches(models_executed, '^\s*\[') THEN models_executed::JSON ->> '$[*]' END, []) AS models_executed
    )
    FROM learner_progress
)
SELECT username, count(*)::INT AS lesson_count, coalesce(max(lesson_progress) > 0, false) AS any_progress,
       list(
           struct_pack(lesson_id, lesson_progress, completed_steps, models_executed, queries_run, last_updated)
           ORDER BY lesson_id
       ) AS entries
FROM stored
GROUP BY username
