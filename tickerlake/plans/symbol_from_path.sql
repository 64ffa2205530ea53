SELECT
    object_key,
    regexp_replace(CASE WHEN len(string_split(object_key, '/')) >= 3 THEN string_split(object_key, '/')[2] ELSE 'unknown' END, '^symbol=', '') AS symbol,
    string_split(object_key, '/')[-1] AS filename,
    'loaded/' || regexp_replace(CASE WHEN len(string_split(object_key, '/')) >= 3 THEN string_split(object_key, '/')[2] ELSE 'unknown' END, '^symbol=', '')
        || '/' || string_split(object_key, '/')[-1] AS archive_key
FROM landing_objects
