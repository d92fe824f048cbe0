-- Label counts, range and class count of the training samples.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(quality) AS BIGINT) AS labelled,
       CAST(count(*) - count(quality) AS BIGINT) AS null_labels,
       CAST(min(quality) AS INT) AS min_grade,
       CAST(max(quality) AS INT) AS max_grade,
       CAST(max(quality) + 1 AS INT) AS num_classes,
       coalesce(count(quality) > 0 AND min(quality) >= 0 AND max(quality) <= 10, false) AS valid
FROM wine_samples
