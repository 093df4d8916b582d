-- The rows of each username that has no account.
WITH sessions AS (
    SELECT *, CASE WHEN json_valid(session_data) AND regexp_matches(session_data, '^\s*\{') THEN session_data::JSON END AS doc
    FROM user_sessions
),
owned (username, source, seen) AS (
    SELECT username, 'progress', last_updated FROM learner_progress
    UNION ALL SELECT doc ->> 'username', 'session', created_at FROM sessions
    UNION ALL SELECT username, 'edit', last_updated FROM model_edits
)
SELECT username, count(*) FILTER (source = 'progress') AS progress_rows, count(*) FILTER (source = 'session') AS session_rows,
       count(*) FILTER (source = 'edit') AS edit_rows, max(seen) AS last_seen
FROM owned ANTI JOIN user_accounts USING (username)
WHERE username IS NOT NULL
GROUP BY username
