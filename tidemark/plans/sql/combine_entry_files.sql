-- Numbered day documents of the legacy landing folders.
SELECT regexp_extract(path, '^(.*/)', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CAST(regexp_extract(path, '([0-9]+)entry\.json$', 1) AS BIGINT) AS slot, content AS body, CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM entry_files WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[0-9]+entry\.json$')
