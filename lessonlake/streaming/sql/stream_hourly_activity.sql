-- The distinct actions of each lesson and hour.
SELECT lesson_id, date_trunc('hour', ts) AS hour_start, count(*) AS actions, count(DISTINCT username) AS learners,
       count(*) FILTER (action = 'validate') AS validations
FROM (SELECT DISTINCT * FROM learner_activity)
WHERE username <> '' AND lesson_id <> ''
GROUP BY ALL
