-- The progress lists as first read.
SELECT username, lesson_id, coalesce(steps, []) AS completed_steps, coalesce(models, []) AS models_executed,
       (steps IS NULL)::INT + (models IS NULL)::INT AS defaulted_lists
FROM (
    SELECT username, lesson_id,
           CASE WHEN json_valid(completed_steps) AND regexp_matches(completed_steps, '^\s*\[') THEN completed_steps::JSON ->> '$[*]' END AS steps,
           CASE WHEN json_valid(models_executed) AND regexp_matches(models_executed, '^\s*\[') THEN models_executed::JSON ->> '$[*]' END AS models
    FROM learner_progress
)
