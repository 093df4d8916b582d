-- The old and the new accounts against every lesson, with the progress after the whole activity log.
WITH accounts AS (SELECT username FROM user_accounts UNION SELECT username FROM ${streaming/stream_registrations})
SELECT username, lesson_id, coalesce(lesson_progress, 0) AS lesson_progress,
       coalesce(len(completed_steps), 0)::INT AS steps_completed, coalesce(len(models_executed), 0)::INT AS models_run,
       coalesce(queries_run, 0) AS queries_run
FROM accounts CROSS JOIN lessons LEFT JOIN ${progress/progress_catch_up} USING (username, lesson_id)
