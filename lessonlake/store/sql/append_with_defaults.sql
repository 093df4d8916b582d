-- The stored progress, and a blank record for each other opened sandbox.
SELECT * FROM learner_progress
UNION ALL
SELECT DISTINCT username, lesson_id, 0, '[]', '[]', 0, TIMESTAMP '2025-07-01'
FROM learner_activity ANTI JOIN learner_progress USING (username, lesson_id)
WHERE action = 'init' AND username <> '' AND lesson_id <> ''
