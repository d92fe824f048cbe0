-- Whether each catalogued upload carries the exact label column.
WITH hdr AS (
  SELECT file_id, raw_names,
         list_transform(raw_names, lambda r: regexp_replace(regexp_replace(r, '^[ \t]+|[ \t]+$', '', 'g'), '["'';]', '', 'g')) AS names
  FROM (SELECT file_id, string_split(line, ';') AS raw_names FROM upload_lines WHERE line_no = 1) h
)
SELECT f.file_id, f.role, coalesce(list_contains(hdr.names, 'quality'), false) AS has_label
FROM upload_files f LEFT JOIN hdr ON f.file_id = hdr.file_id
