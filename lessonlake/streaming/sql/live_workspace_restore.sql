-- The sessions after the whole storage log, each with its account and that account's edits.
WITH sessions AS (
    SELECT *, CASE WHEN json_valid(session_data) AND regexp_matches(session_data, '^\s*\{') THEN session_data::JSON ->> 'username' END AS username
    FROM ${store/merge_sessions}
),
workspaces AS (
    SELECT username, email, schema_name, count(model_name) AS saved_models
    FROM ${store/merge_accounts} LEFT JOIN ${store/merge_model_edits} USING (username)
    GROUP BY ALL
)
SELECT session_token, username,
       CASE WHEN created_at > TIMESTAMP '2025-06-30' THEN if(saved_models IS NULL, 'no_account', 'restored') ELSE 'expired' END AS verdict,
       email, schema_name, saved_models
FROM sessions LEFT JOIN workspaces USING (username)
