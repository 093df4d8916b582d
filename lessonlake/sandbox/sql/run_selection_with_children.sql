-- Every way down from each run's selected models.
WITH RECURSIVE runs AS (SELECT DISTINCT * FROM learner_activity WHERE action = 'run'),
texts AS (
    SELECT username, lesson_id, model_name, coalesce(model_sql, default_sql) AS text
    FROM (SELECT DISTINCT username, lesson_id FROM runs)
    JOIN lesson_models USING (lesson_id)
    LEFT JOIN model_edits USING (username, lesson_id, model_name)
),
reads AS (
    SELECT DISTINCT username, lesson_id, model_name, mention[6:-3] AS input_name
    FROM (SELECT *, unnest(regexp_extract_all(text, 'ref\((''\w+''|"\w+")\)')) AS mention FROM texts)
),
ways (seq, learner, lesson, with_children, model, steps) AS (
    SELECT seq, username, lesson_id, with_children, model_name, 0
    FROM runs JOIN lesson_models USING (lesson_id)
    WHERE list_contains(models, model_name)
    UNION
    SELECT seq, learner, lesson, with_children, model_name, steps + 1
    FROM ways JOIN reads ON username IS NOT DISTINCT FROM learner AND lesson_id = lesson AND input_name = model
    WHERE with_children AND steps < (SELECT count(*) FROM lesson_models)
)
SELECT seq, model AS model_name, min(steps) AS distance FROM ways GROUP BY ALL
