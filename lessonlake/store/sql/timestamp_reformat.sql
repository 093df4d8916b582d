-- The time inside each session's JSON, to the second and to the day.
WITH sessions AS (
    SELECT *, CASE WHEN json_valid(session_data) AND regexp_matches(session_data, '^\s*\{') THEN session_data::JSON END AS doc
    FROM user_sessions
),
timed AS (
    SELECT session_token, doc ->> 'created_at' AS sent,
           CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') AND sent >= '0001'
                THEN try_cast(sent AS TIMESTAMP) END AS moment
    FROM sessions
)
SELECT session_token, strftime(moment, '%Y-%m-%d %H:%M:%S') AS second_text,
       coalesce(strftime(moment, '%Y-%m-%d'), 'N/A') AS day_text
FROM timed
