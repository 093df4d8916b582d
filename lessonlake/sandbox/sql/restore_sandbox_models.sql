-- The texts of each opened sandbox.
SELECT username, lesson_id, model_name, coalesce(edits.model_sql, default_sql) AS model_sql,
       edits.model_sql IS NOT NULL AS restored,
       count(edits.model_sql) OVER (PARTITION BY username, lesson_id) AS restored_count
FROM (SELECT DISTINCT username, lesson_id FROM learner_activity WHERE action = 'init' AND username <> '')
JOIN lesson_models USING (lesson_id)
LEFT JOIN model_edits AS edits USING (username, lesson_id, model_name)
