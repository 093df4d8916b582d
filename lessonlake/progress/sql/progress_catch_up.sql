-- The stored records, continued by the whole log at once.
WITH actions AS (
    SELECT DISTINCT *,
           CASE action WHEN 'init' THEN 20 WHEN 'save' THEN 5 WHEN 'run' THEN 30 WHEN 'query' THEN 10 WHEN 'validate' THEN 35 END AS points,
           CASE action WHEN 'init' THEN 'sandbox_initialized' WHEN 'save' THEN 'model_saved_' || models[1] || '.sql'
                       WHEN 'run' THEN 'models_executed' WHEN 'query' THEN 'query_executed' ELSE 'lesson_completed' END AS step
    FROM learner_activity
    WHERE username <> '' AND lesson_id <> '' AND points IS NOT NULL
),
listed AS (
    SELECT username, lesson_id, sum(points) AS points, list(step ORDER BY seq) AS steps,
           flatten(list(if(action = 'run', coalesce(models, []), []) ORDER BY seq)) AS models,
           count(*) FILTER (action = 'query') AS queries, max(ts) AS last_ts
    FROM actions
    GROUP BY username, lesson_id
),
folded AS (
    SELECT * REPLACE (
        list_filter(steps, lambda step, place: step IS NOT NULL AND list_position(steps, step) = place) AS steps,
        list_filter(models, lambda model, place: model IS NOT NULL AND list_position(models, model) = place) AS models
    )
    FROM listed
),
stored AS (
    SELECT * REPLACE (
        coalesce(CASE WHEN json_valid(completed_steps) AND regexp_matches(completed_steps, '^\s*\[') THEN completed_steps::JSON ->> '$[*]' END, []) AS completed_steps,
        coalesce(CASE WHEN json_valid(models_executed) AND regexp_matches(models_executed, '^\s*\[') THEN models_executed::JSON ->> '$[*]' END, []) AS models_executed
    )
    FROM learner_progress
)
SELECT * FROM stored ANTI JOIN folded USING (username, lesson_id)
UNION ALL
SELECT username, lesson_id, least(coalesce(lesson_progress, 0) + points, 100)::INT,
       list_concat(completed_steps, list_filter(steps, lambda step: list_contains(completed_steps, step) IS NOT TRUE)),
       list_concat(models_executed, list_filter(models, lambda model: list_contains(models_executed, model) IS NOT TRUE)),
       (coalesce(queries_run, 0) + queries)::INT, last_ts
FROM folded LEFT JOIN stored USING (username, lesson_id)
