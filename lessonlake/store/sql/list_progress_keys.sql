-- The progress keys of the user that each listing names.
SELECT DISTINCT seq, concat_ws(':', 'progress', username, lesson_id) AS listed_key
FROM storage_calls JOIN learner_progress ON username = rtrim(store_key[10:], ':')
WHERE op = 'list' AND starts_with(store_key, 'progress:')
