-- The sessions under a day old, with their accounts.
WITH sessions AS (
    SELECT *, CASE WHEN json_valid(session_data) AND regexp_matches(session_data, '^\s*\{') THEN session_data::JSON END AS doc
    FROM user_sessions
)
SELECT session_token, username, email, schema_name, sessions.created_at, sessions.created_at + INTERVAL 1 DAY AS expires_at
FROM sessions JOIN user_accounts ON username = (doc ->> 'username')
WHERE sessions.created_at > TIMESTAMP '2025-05-31'
