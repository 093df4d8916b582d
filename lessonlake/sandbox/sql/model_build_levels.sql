-- Every way up from each model. One as long as the lesson has models must have gone through a cycle.
WITH RECURSIVE texts AS (
    SELECT username, lesson_id, model_name, coalesce(model_sql, default_sql) AS text
    FROM (SELECT DISTINCT username, lesson_id FROM model_edits)
    JOIN lesson_models USING (lesson_id)
    LEFT JOIN model_edits USING (username, lesson_id, model_name)
),
reads AS (
    SELECT DISTINCT username, lesson_id, model_name, mention[6:-3] AS input_name
    FROM (SELECT *, unnest(regexp_extract_all(text, 'ref\((''\w+''|"\w+")\)')) AS mention FROM texts)
),
offered AS (
    SELECT lesson_id AS home, model_name AS name, 'model' AS kind FROM lesson_models
    UNION SELECT lesson_id, unnest(csv_tables), 'csv' FROM lessons
),
edges AS (
    SELECT reads.*, coalesce(max(kind) FILTER (home = lesson_id), if(count(home) > 0, 'other_lesson', 'missing')) AS input_kind
    FROM reads LEFT JOIN offered ON name = input_name
    GROUP BY username, lesson_id, model_name, input_name
),
ways (username, lesson_id, origin, model_name, steps, size) AS (
    SELECT username, lesson_id, model_name, model_name, 0, count(*) OVER (PARTITION BY username, lesson_id) FROM texts
    UNION
    SELECT username, lesson_id, origin, input_name, steps + 1, size
    FROM ways JOIN edges USING (username, lesson_id, model_name)
    WHERE input_kind = 'model' AND steps < size
)
SELECT username, lesson_id, origin AS model_name,
       CASE WHEN bool_or(steps = size) THEN 'cycle' WHEN bool_or(input_kind = 'missing') THEN 'missing_input'
            ELSE 'ready' END AS status,
       CASE WHEN status = 'ready' THEN max(steps) END AS build_level
FROM ways LEFT JOIN edges USING (username, lesson_id, model_name)
GROUP BY username, lesson_id, origin
