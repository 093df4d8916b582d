-- Each model's edits, by how they differ from its default.
WITH classed AS (
    SELECT lesson_id, model_name, regexp_replace(model_sql, '[ \t\r\n]', '', 'g') AS bare,
           CASE WHEN model_sql = default_sql THEN 'identical'
                WHEN bare = regexp_replace(default_sql, '[ \t\r\n]', '', 'g') THEN 'spacing_only'
                WHEN bare = '' THEN 'emptied' WHEN bare <> '' THEN 'changed' END AS verdict
    FROM lesson_models LEFT JOIN model_edits USING (lesson_id, model_name)
)
SELECT lesson_id, model_name, count(verdict) AS edits, count(*) FILTER (verdict = 'identical') AS identical,
       count(*) FILTER (verdict = 'spacing_only') AS spacing_only, count(*) FILTER (verdict = 'emptied') AS emptied,
       count(*) FILTER (verdict = 'changed') AS changed, count(DISTINCT bare) FILTER (verdict = 'changed') AS variants
FROM classed
GROUP BY lesson_id, model_name
