-- Each account's figures in each catalogued lesson.
WITH grid AS (
    SELECT username, created_at, unnest((SELECT list(lesson_id) FROM lessons)) AS lesson_id,
           username IN (SELECT username FROM learner_progress WHERE lesson_progress > 0) AS has_progress
    FROM user_accounts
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
       coalesce(queries_run, 0) AS queries_run, strftime(last_updated, '%Y-%m-%d %H:%M:%S') AS last_updated_text,
       coalesce(strftime(created_at, '%Y-%m-%d'), 'N/A') AS member_since, has_progress
FROM grid LEFT JOIN stored USING (username, lesson_id)
