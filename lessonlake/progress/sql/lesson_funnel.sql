-- Each stage as the first matching action after the stage before.
WITH opened AS (
    SELECT username, lesson_id, min(seq) AS reached, arg_min(ts, seq) AS moment
    FROM learner_activity
    WHERE action = 'init' AND username <> ''
    GROUP BY username, lesson_id
),
ran AS (
    SELECT username, lesson_id, min(seq) AS reached, arg_min(ts, seq) AS moment
    FROM learner_activity JOIN opened AS earlier USING (username, lesson_id)
    WHERE action = 'run' AND seq > earlier.reached
    GROUP BY username, lesson_id
),
queried AS (
    SELECT username, lesson_id, min(seq) AS reached, arg_min(ts, seq) AS moment
    FROM learner_activity JOIN ran AS earlier USING (username, lesson_id)
    WHERE action = 'query' AND seq > earlier.reached
    GROUP BY username, lesson_id
),
validated AS (
    SELECT username, lesson_id, min(seq) AS reached, arg_min(ts, seq) AS moment
    FROM learner_activity JOIN queried AS earlier USING (username, lesson_id)
    WHERE action = 'validate' AND seq > earlier.reached
    GROUP BY username, lesson_id
)
SELECT lesson_id, count(opened.reached) AS opened, count(ran.reached) AS ran, count(queried.reached) AS queried,
       count(validated.reached) AS validated,
       median((epoch_us(validated.moment) - epoch_us(opened.moment)) / 1e6) AS median_seconds
FROM lessons
LEFT JOIN opened USING (lesson_id)
LEFT JOIN ran USING (username, lesson_id)
LEFT JOIN queried USING (username, lesson_id)
LEFT JOIN validated USING (username, lesson_id)
GROUP BY lesson_id
