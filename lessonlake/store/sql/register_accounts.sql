-- The stored accounts, and one for the earliest valid form of each unseen name.
SELECT username, email, schema_name, created_at, false AS is_new FROM user_accounts
UNION ALL
SELECT username, arg_min(email, seq), 'learner_' || sha256(username)[:8], arg_min(ts, seq), true
FROM signups ANTI JOIN user_accounts USING (username)
WHERE username <> '' AND length(secret) >= 6 AND secret = confirmation AND contains(email, '@') AND contains(email, '.')
GROUP BY username
