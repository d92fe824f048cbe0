-- Rows and share per grade on each side of the keyed split.
WITH s AS (SELECT CASE WHEN substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' ELSE 'holdout' END AS side, quality FROM wine_samples WHERE quality IS NOT NULL),
c AS (SELECT side, quality AS grade, count(*) AS n FROM s GROUP BY side, quality)
SELECT side, CAST(grade AS INT) AS grade, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY side) AS share
FROM c
