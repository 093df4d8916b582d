-- The first rule that each form fails.
SELECT DISTINCT seq, username,
       CASE WHEN (username <> '' AND email <> '' AND secret <> '' AND confirmation <> '') IS NOT TRUE THEN 'empty_field'
            WHEN length(secret) < 6 THEN 'short_secret'
            WHEN secret <> confirmation THEN 'mismatch'
            WHEN NOT contains(email, '@') OR NOT contains(email, '.') THEN 'bad_email'
            ELSE 'ok' END AS verdict
FROM signups
