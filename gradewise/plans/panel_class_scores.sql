-- Per-grade support, predicted count, true positives and F1 of panel grades.
WITH official AS (
  SELECT sample_id, max(quality) AS label, max(colour) AS colour
  FROM wine_samples WHERE quality IS NOT NULL GROUP BY sample_id
),
pairs AS (
  SELECT p.taster_id, o.label, p.grade AS prediction, lower(trim(o.colour)) AS colour
  FROM panel_grades p JOIN official o ON p.sample_id = o.sample_id
  WHERE p.grade IS NOT NULL
),
classes AS (
  SELECT grade, sum(s) AS support, sum(p) AS predicted, sum(t) AS tp FROM (
    SELECT label AS grade, 1 AS s, CASE WHEN label = prediction THEN 1 ELSE 0 END AS p, CASE WHEN label = prediction THEN 1 ELSE 0 END AS t FROM pairs
    UNION ALL
    SELECT prediction AS grade, 0 AS s, 1 AS p, 0 AS t FROM pairs WHERE label <> prediction
  ) x GROUP BY grade
)
SELECT CAST(grade AS INT) AS grade, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted,
       CAST(tp AS BIGINT) AS tp, 2.0 * tp / (support + predicted) AS f1
FROM classes
