-- A running sum over all of each learner's actions in a lesson.
WITH actions AS (
    SELECT DISTINCT seq, username, lesson_id,
           CASE action WHEN 'init' THEN 20 WHEN 'save' THEN 5 WHEN 'run' THEN 30 WHEN 'query' THEN 10 WHEN 'validate' THEN 35 END AS points
    FROM learner_activity
    WHERE username <> '' AND lesson_id <> '' AND points IS NOT NULL
)
SELECT seq, username, lesson_id, least(total, 100)::INT AS progress_after,
       (least(total, 100) - least(total - points, 100))::INT AS points_gained,
       total >= 100 AND total - points < 100 AS reached_full
FROM (SELECT *, sum(points) OVER (PARTITION BY username, lesson_id ORDER BY seq) AS total FROM actions)
