-- Each completed step, title-cased one character at a time.
WITH stored AS (
    SELECT * REPLACE (
        coalesce(CASE WHEN json_valid(completed_steps) AND regexp_matches(completed_steps, '^\s*\[') THEN completed_steps::JSON ->> '$[*]' END, []) AS completed_steps,
        coalesce(CASE WHEN json_valid(models_executed) AND regexp_matches(models_executed, '^\s*\[') THEN models_executed::JSON ->> '$[*]' END, []) AS models_executed
    )
    FROM learner_progress
),
steps AS (
    SELECT username, lesson_id, generate_subscripts(completed_steps, 1)::INT AS step_no, unnest(completed_steps) AS step
    FROM stored
)
SELECT *,
       if(step = '', '', replace(array_to_string(list_transform(
           range(1, length(step) + 1),
           lambda place: if(place > 1 AND regexp_matches(step[place - 1], '[\p{Lu}\p{Ll}\p{Lt}]'), lower(step[place]), upper(step[place]))
       ), ''), '_', ' ')) AS label,
       CASE WHEN starts_with(step, 'model_saved_') AND ends_with(step, '.sql') THEN step[13:length(step) - 4] END AS saved_model
FROM steps
