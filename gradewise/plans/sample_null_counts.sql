-- Nulls per column of the training samples, with each column's type.
SELECT 'sample_id' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(sample_id) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'producer_id' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(producer_id) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'colour' AS column_name, 'string' AS data_type, CAST(count(*) - count(colour) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'vintage' AS column_name, 'int' AS data_type, CAST(count(*) - count(vintage) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS column_name, 'double' AS data_type, CAST(count(*) - count(fixed_acidity) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, 'double' AS data_type, CAST(count(*) - count(volatile_acidity) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, 'double' AS data_type, CAST(count(*) - count(citric_acid) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, 'double' AS data_type, CAST(count(*) - count(residual_sugar) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, 'double' AS data_type, CAST(count(*) - count(chlorides) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, 'double' AS data_type, CAST(count(*) - count(free_sulfur_dioxide) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, 'double' AS data_type, CAST(count(*) - count(total_sulfur_dioxide) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, 'double' AS data_type, CAST(count(*) - count(density) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, 'double' AS data_type, CAST(count(*) - count(ph) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, 'double' AS data_type, CAST(count(*) - count(sulphates) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, 'double' AS data_type, CAST(count(*) - count(alcohol) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'quality' AS column_name, 'int' AS data_type, CAST(count(*) - count(quality) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'measured_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) - count(measured_at) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) - count(received_at) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'lab_note' AS column_name, 'string' AS data_type, CAST(count(*) - count(lab_note) AS BIGINT) AS null_count FROM wine_samples
