-- The parts of each logged key.
SELECT seq, kind,
       coalesce(kind IN ('user', 'session') OR (kind = 'progress' AND len(part) = 3) OR (kind = 'model' AND len(part) = 4), false) AS accepted,
       CASE WHEN kind = 'user' THEN store_key[6:] WHEN accepted AND kind <> 'session' THEN part[2] END AS username,
       CASE WHEN kind = 'session' THEN store_key[9:] END AS session_token,
       CASE WHEN accepted AND kind IN ('progress', 'model') THEN part[3] END AS lesson_id,
       CASE WHEN accepted AND kind = 'model' THEN part[4] END AS model_name
FROM (
    SELECT DISTINCT seq, store_key, string_split(store_key, ':') AS part,
           nullif(regexp_extract(store_key, '^(user|session|progress|model):', 1), '') AS kind
    FROM storage_calls
    WHERE op IN ('get', 'set', 'delete')
)
