-- The digest of each session's username and ISO time.
WITH sessions AS (
    SELECT *, CASE WHEN json_valid(session_data) AND regexp_matches(session_data, '^\s*\{') THEN session_data::JSON END AS doc
    FROM user_sessions
)
SELECT session_token, doc ->> 'username' AS username,
       sha256(username || replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')) AS fingerprint
FROM sessions
