-- Raw and cleaned header names per upload and position, with empty or colliding names flagged.
WITH hdr AS (
  SELECT file_id, raw_names,
         list_transform(raw_names, lambda r: regexp_replace(regexp_replace(r, '^[ \t]+|[ \t]+$', '', 'g'), '["'';]', '', 'g')) AS names
  FROM (SELECT file_id, string_split(line, ';') AS raw_names FROM upload_lines WHERE line_no = 1) h
),
pos AS (
  SELECT file_id, raw_names, names, generate_subscripts(names, 1) AS position FROM hdr
)
SELECT file_id, CAST(position AS INT) AS position, raw_names[position] AS raw_name, names[position] AS clean_name,
       CASE WHEN names[position] = '' THEN 'empty'
            WHEN list_contains(list_transform(names[1:position - 1], lambda n: lower(n)), lower(names[position])) THEN 'duplicate'
       END AS problem
FROM pos
