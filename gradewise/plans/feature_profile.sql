-- Nulls, NaNs, present values and mean of present values per measurement.
SELECT 'fixed_acidity' AS column_name, CAST(count(*) - count(fixed_acidity) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(fixed_acidity)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(fixed_acidity)) AS BIGINT) AS present, avg(fixed_acidity) FILTER (WHERE NOT isnan(fixed_acidity)) AS mean FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, CAST(count(*) - count(volatile_acidity) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(volatile_acidity)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(volatile_acidity)) AS BIGINT) AS present, avg(volatile_acidity) FILTER (WHERE NOT isnan(volatile_acidity)) AS mean FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, CAST(count(*) - count(citric_acid) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(citric_acid)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(citric_acid)) AS BIGINT) AS present, avg(citric_acid) FILTER (WHERE NOT isnan(citric_acid)) AS mean FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, CAST(count(*) - count(residual_sugar) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(residual_sugar)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(residual_sugar)) AS BIGINT) AS present, avg(residual_sugar) FILTER (WHERE NOT isnan(residual_sugar)) AS mean FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, CAST(count(*) - count(chlorides) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(chlorides)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(chlorides)) AS BIGINT) AS present, avg(chlorides) FILTER (WHERE NOT isnan(chlorides)) AS mean FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, CAST(count(*) - count(free_sulfur_dioxide) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(free_sulfur_dioxide)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) AS BIGINT) AS present, avg(free_sulfur_dioxide) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) AS mean FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, CAST(count(*) - count(total_sulfur_dioxide) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(total_sulfur_dioxide)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) AS BIGINT) AS present, avg(total_sulfur_dioxide) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) AS mean FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, CAST(count(*) - count(density) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(density)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(density)) AS BIGINT) AS present, avg(density) FILTER (WHERE NOT isnan(density)) AS mean FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, CAST(count(*) - count(ph) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(ph)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(ph)) AS BIGINT) AS present, avg(ph) FILTER (WHERE NOT isnan(ph)) AS mean FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, CAST(count(*) - count(sulphates) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(sulphates)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(sulphates)) AS BIGINT) AS present, avg(sulphates) FILTER (WHERE NOT isnan(sulphates)) AS mean FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, CAST(count(*) - count(alcohol) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(alcohol)) AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE NOT isnan(alcohol)) AS BIGINT) AS present, avg(alcohol) FILTER (WHERE NOT isnan(alcohol)) AS mean FROM wine_samples
