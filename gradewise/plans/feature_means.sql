-- Mean of each measurement over values that are neither null nor NaN.
SELECT 'fixed_acidity' AS column_name, avg(fixed_acidity) FILTER (WHERE NOT isnan(fixed_acidity)) AS mean FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, avg(volatile_acidity) FILTER (WHERE NOT isnan(volatile_acidity)) AS mean FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, avg(citric_acid) FILTER (WHERE NOT isnan(citric_acid)) AS mean FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, avg(residual_sugar) FILTER (WHERE NOT isnan(residual_sugar)) AS mean FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, avg(chlorides) FILTER (WHERE NOT isnan(chlorides)) AS mean FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, avg(free_sulfur_dioxide) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) AS mean FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, avg(total_sulfur_dioxide) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) AS mean FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, avg(density) FILTER (WHERE NOT isnan(density)) AS mean FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, avg(ph) FILTER (WHERE NOT isnan(ph)) AS mean FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, avg(sulphates) FILTER (WHERE NOT isnan(sulphates)) AS mean FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, avg(alcohol) FILTER (WHERE NOT isnan(alcohol)) AS mean FROM wine_samples
