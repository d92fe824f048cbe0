-- Feature columns of each upload: cleaned header names except the label, in order.
WITH hdr AS (
  SELECT file_id, raw_names,
         list_transform(raw_names, lambda r: regexp_replace(regexp_replace(r, '^[ \t]+|[ \t]+$', '', 'g'), '["'';]', '', 'g')) AS names
  FROM (SELECT file_id, string_split(line, ';') AS raw_names FROM upload_lines WHERE line_no = 1) h
)
SELECT file_id, list_filter(names, lambda n: n <> 'quality') AS features FROM hdr
