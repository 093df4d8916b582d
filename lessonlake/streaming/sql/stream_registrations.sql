-- The earliest valid form of each unseen name.
SELECT username, min(seq) AS seq, arg_min(email, seq) AS email, 'learner_' || sha256(username)[:8] AS schema_name,
       arg_min(ts, seq) AS created_at
FROM signups ANTI JOIN user_accounts USING (username)
WHERE username <> '' AND length(secret) >= 6 AND secret = confirmation AND contains(email, '@') AND contains(email, '.')
GROUP BY username
