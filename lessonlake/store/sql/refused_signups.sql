-- Every form but the first valid one for each unseen name.
WITH forms AS (
    SELECT DISTINCT seq, ts, username, email,
           CASE WHEN (username <> '' AND email <> '' AND secret <> '' AND confirmation <> '') IS NOT TRUE THEN 'empty_field'
                WHEN length(secret) < 6 THEN 'short_secret'
                WHEN secret <> confirmation THEN 'mismatch'
                WHEN NOT contains(email, '@') OR NOT contains(email, '.') THEN 'bad_email' END AS failed_rule
    FROM signups
)
SELECT seq, ts, username, email, coalesce(failed_rule, 'name_taken') AS verdict
FROM forms
WHERE seq NOT IN (
    SELECT min(seq) FROM forms ANTI JOIN user_accounts USING (username) WHERE failed_rule IS NULL GROUP BY username
)
