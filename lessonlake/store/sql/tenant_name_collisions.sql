-- The names whose derived schema is not theirs alone.
SELECT username, 'learner_' || sha256(username)[:8] AS schema_name, count(*) OVER (PARTITION BY schema_name) AS sharing_names,
       username IN (SELECT username FROM user_accounts) AS has_account
FROM (SELECT username FROM user_accounts UNION SELECT username FROM signups)
WHERE username <> ''
QUALIFY sharing_names > 1
