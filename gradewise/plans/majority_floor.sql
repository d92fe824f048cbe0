-- Holdout accuracy and weighted F1 of always predicting the most common training grade.
WITH s AS (SELECT CASE WHEN substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' ELSE 'holdout' END AS side, quality FROM wine_samples WHERE quality IS NOT NULL),
top AS (
  SELECT quality AS majority_grade FROM s WHERE side = 'train'
  GROUP BY quality ORDER BY count(*) DESC, quality ASC LIMIT 1
),
h AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE quality = (SELECT majority_grade FROM top)) AS hits
  FROM s WHERE side = 'holdout'
),
r AS (SELECT n, CAST(hits AS DOUBLE) / n AS acc FROM h)
SELECT CAST((SELECT majority_grade FROM top) AS INT) AS majority_grade, CAST(n AS BIGINT) AS n,
       acc AS accuracy, acc * 2.0 * acc / (acc + 1.0) AS f1
FROM r
