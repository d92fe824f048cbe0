-- One cell per data line and header position of every upload, raw field text kept.
WITH hdr AS (
  SELECT file_id, raw_names,
         list_transform(raw_names, lambda r: regexp_replace(regexp_replace(r, '^[ \t]+|[ \t]+$', '', 'g'), '["'';]', '', 'g')) AS names
  FROM (SELECT file_id, string_split(line, ';') AS raw_names FROM upload_lines WHERE line_no = 1) h
),
body AS (
  SELECT l.file_id, l.line_no, l.line, string_split(l.line, ';') AS fields, hdr.names
  FROM upload_lines l JOIN hdr ON l.file_id = hdr.file_id
  WHERE l.line_no > 1
),
cells AS (
  SELECT file_id, line_no, CAST(position AS INT) AS position, names[position] AS column_name,
         nullif(fields[position], '') AS value
  FROM (SELECT *, generate_subscripts(names, 1) AS position FROM body) b
)
SELECT file_id, line_no, position, column_name, value FROM cells
