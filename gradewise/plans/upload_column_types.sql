-- Per upload and header position, the type inference would give its non-empty fields.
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
),
stats AS (
  SELECT file_id, position, count(*) AS nonempty,
         bool_and(regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS all_int,
         bool_and(regexp_matches(value, '^[+-]?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS all_bigint,
         bool_and(regexp_matches(trim(value), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(value) = 'NaN') AS all_double
  FROM cells WHERE value IS NOT NULL GROUP BY file_id, position
),
names AS (
  SELECT file_id, CAST(position AS INT) AS position, names[position] AS column_name
  FROM (SELECT file_id, names, generate_subscripts(names, 1) AS position FROM hdr) h
)
SELECT n.file_id, n.position, n.column_name,
       CASE WHEN coalesce(s.nonempty, 0) = 0 THEN 'string'
            WHEN s.all_int THEN 'int'
            WHEN s.all_bigint THEN 'bigint'
            WHEN s.all_double THEN 'double'
            ELSE 'string' END AS data_type
FROM names n LEFT JOIN stats s ON n.file_id = s.file_id AND n.position = s.position
