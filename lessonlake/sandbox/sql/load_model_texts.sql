-- The text of each requested model, and where it comes from.
WITH wanted AS (
    SELECT DISTINCT part[2] AS username, part[3] AS lesson_id, part[4] AS model_name
    FROM (SELECT string_split(store_key, ':') AS part FROM storage_calls WHERE op = 'get')
    WHERE part[1] = 'model' AND len(part) = 4
)
SELECT username, lesson_id, model_name, coalesce(edits.model_sql, default_sql, '') AS model_sql,
       CASE WHEN edits.model_sql IS NOT NULL THEN 'edit' WHEN default_sql IS NOT NULL THEN 'default' ELSE 'none' END AS origin
FROM wanted
LEFT JOIN model_edits AS edits USING (username, lesson_id, model_name)
LEFT JOIN lesson_models USING (lesson_id, model_name)
