-- Data lines of accepted uploads with a wrong field count or a non-numeric token.
WITH hdr AS (
  SELECT file_id, raw_names,
         list_transform(raw_names, lambda r: regexp_replace(regexp_replace(r, '^[ \t]+|[ \t]+$', '', 'g'), '["'';]', '', 'g')) AS names
  FROM (SELECT file_id, string_split(line, ';') AS raw_names FROM upload_lines WHERE line_no = 1) h
),
status AS (
  SELECT f.file_id, f.role, coalesce(hdr.names, CAST([] AS VARCHAR[])) AS names
  FROM upload_files f LEFT JOIN hdr ON f.file_id = hdr.file_id
),
assessed AS (
  SELECT file_id, role, names,
         CASE WHEN list_contains(names, '') OR len(list_distinct(list_transform(names, lambda n: lower(n)))) < len(names) THEN 'bad_header'
              WHEN role IN ('training', 'validation') AND NOT list_contains(names, 'quality') THEN 'missing_label'
              WHEN list_sort(list_filter(names, lambda n: n <> 'quality')) <> list_sort(['fixed acidity', 'volatile acidity', 'citric acid', 'residual sugar', 'chlorides', 'free sulfur dioxide', 'total sulfur dioxide', 'density', 'pH', 'sulphates', 'alcohol'])
                   OR (role NOT IN ('training', 'validation') AND list_contains(names, 'quality')) THEN 'unexpected_columns'
         END AS reason
  FROM status
),
lines AS (
  SELECT l.file_id, l.line_no, l.line, string_split(l.line, ';') AS fields, j.names
  FROM upload_lines l JOIN assessed j ON l.file_id = j.file_id
  WHERE l.line_no > 1 AND j.reason IS NULL
),
r AS (
  SELECT file_id, line_no, line,
         CASE WHEN len(fields) <> len(names) THEN 'field_count'
              WHEN len(list_filter(fields, lambda f: f <> '' AND NOT regexp_matches(trim(f), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) > 0 THEN 'bad_value'
         END AS reason
  FROM lines
)
SELECT file_id, line_no, reason, line FROM r WHERE reason IS NOT NULL
