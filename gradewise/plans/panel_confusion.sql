-- Pairs per (official grade, panel grade) combination.
WITH official AS (
  SELECT sample_id, max(quality) AS label, max(colour) AS colour
  FROM wine_samples WHERE quality IS NOT NULL GROUP BY sample_id
),
pairs AS (
  SELECT p.taster_id, o.label, p.grade AS prediction, lower(trim(o.colour)) AS colour
  FROM panel_grades p JOIN official o ON p.sample_id = o.sample_id
  WHERE p.grade IS NOT NULL
)
SELECT CAST(label AS INT) AS label, CAST(prediction AS INT) AS prediction, CAST(count(*) AS BIGINT) AS n
FROM pairs GROUP BY label, prediction
