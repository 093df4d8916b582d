-- The headline figures of each requested key.
WITH wanted AS (
    SELECT DISTINCT part[2] AS username, part[3] AS lesson_id
    FROM (SELECT string_split(store_key, ':') AS part FROM storage_calls WHERE op = 'get')
    WHERE part[1] = 'progress' AND len(part) = 3
),
stored AS (
    SELECT * REPLACE (
        coalesce(CASE WHEN json_valid(completed_steps) AND regexp_matches(completed_steps, '^\s*\[') THEN completed_steps::JSON ->> '$[*]' END, []) AS completed_steps,
        coalesce(CASE WHEN json_valid(models_executed) AND regexp_matches(models_executed, '^\s*\[') THEN models_executed::JSON ->> '$[*]' END, []) AS models_executed
    )
    FROM learner_progress
)
SELECT username, lesson_id, coalesce(lesson_progress, 0) AS lesson_progress,
       coalesce(len(completed_steps), 0)::INT AS steps_completed, coalesce(len(models_executed), 0)::INT AS models_run,
       coalesce(queries_run, 0) AS queries_run
FROM wanted LEFT JOIN stored USING (username, lesson_id)
