SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, timezone('UTC', modificationTime) AS modification_time, length
FROM letter_files WHERE ends_with(path, '.pdf')
