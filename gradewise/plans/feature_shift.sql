-- Per measurement, scoring requests' mean against the training samples' mean, in training standard deviations.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
per_feature AS (
SELECT 'fixed_acidity' AS column_name,
       (SELECT avg(fixed_acidity) FILTER (WHERE NOT isnan(fixed_acidity)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(fixed_acidity) FILTER (WHERE NOT isnan(fixed_acidity)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(fixed_acidity) FILTER (WHERE NOT isnan(fixed_acidity)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'volatile_acidity' AS column_name,
       (SELECT avg(volatile_acidity) FILTER (WHERE NOT isnan(volatile_acidity)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(volatile_acidity) FILTER (WHERE NOT isnan(volatile_acidity)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(volatile_acidity) FILTER (WHERE NOT isnan(volatile_acidity)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'citric_acid' AS column_name,
       (SELECT avg(citric_acid) FILTER (WHERE NOT isnan(citric_acid)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(citric_acid) FILTER (WHERE NOT isnan(citric_acid)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(citric_acid) FILTER (WHERE NOT isnan(citric_acid)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'residual_sugar' AS column_name,
       (SELECT avg(residual_sugar) FILTER (WHERE NOT isnan(residual_sugar)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(residual_sugar) FILTER (WHERE NOT isnan(residual_sugar)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(residual_sugar) FILTER (WHERE NOT isnan(residual_sugar)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'chlorides' AS column_name,
       (SELECT avg(chlorides) FILTER (WHERE NOT isnan(chlorides)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(chlorides) FILTER (WHERE NOT isnan(chlorides)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(chlorides) FILTER (WHERE NOT isnan(chlorides)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name,
       (SELECT avg(free_sulfur_dioxide) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(free_sulfur_dioxide) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(free_sulfur_dioxide) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name,
       (SELECT avg(total_sulfur_dioxide) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(total_sulfur_dioxide) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(total_sulfur_dioxide) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'density' AS column_name,
       (SELECT avg(density) FILTER (WHERE NOT isnan(density)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(density) FILTER (WHERE NOT isnan(density)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(density) FILTER (WHERE NOT isnan(density)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'ph' AS column_name,
       (SELECT avg(ph) FILTER (WHERE NOT isnan(ph)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(ph) FILTER (WHERE NOT isnan(ph)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(ph) FILTER (WHERE NOT isnan(ph)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'sulphates' AS column_name,
       (SELECT avg(sulphates) FILTER (WHERE NOT isnan(sulphates)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(sulphates) FILTER (WHERE NOT isnan(sulphates)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(sulphates) FILTER (WHERE NOT isnan(sulphates)) FROM requests) AS scoring_mean
UNION ALL
SELECT 'alcohol' AS column_name,
       (SELECT avg(alcohol) FILTER (WHERE NOT isnan(alcohol)) FROM wine_samples WHERE quality IS NOT NULL) AS train_mean,
       (SELECT stddev_samp(alcohol) FILTER (WHERE NOT isnan(alcohol)) FROM wine_samples WHERE quality IS NOT NULL) AS train_std,
       (SELECT avg(alcohol) FILTER (WHERE NOT isnan(alcohol)) FROM requests) AS scoring_mean
)
SELECT column_name, train_mean, train_std, scoring_mean, (scoring_mean - train_mean) / train_std AS shift FROM per_feature
