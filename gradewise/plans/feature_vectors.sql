-- Whole-table-filled measurements packed into one ordered list per sample.
WITH m AS (
  SELECT avg(fixed_acidity) FILTER (WHERE NOT isnan(fixed_acidity)) AS fixed_acidity,
       avg(volatile_acidity) FILTER (WHERE NOT isnan(volatile_acidity)) AS volatile_acidity,
       avg(citric_acid) FILTER (WHERE NOT isnan(citric_acid)) AS citric_acid,
       avg(residual_sugar) FILTER (WHERE NOT isnan(residual_sugar)) AS residual_sugar,
       avg(chlorides) FILTER (WHERE NOT isnan(chlorides)) AS chlorides,
       avg(free_sulfur_dioxide) FILTER (WHERE NOT isnan(free_sulfur_dioxide)) AS free_sulfur_dioxide,
       avg(total_sulfur_dioxide) FILTER (WHERE NOT isnan(total_sulfur_dioxide)) AS total_sulfur_dioxide,
       avg(density) FILTER (WHERE NOT isnan(density)) AS density,
       avg(ph) FILTER (WHERE NOT isnan(ph)) AS ph,
       avg(sulphates) FILTER (WHERE NOT isnan(sulphates)) AS sulphates,
       avg(alcohol) FILTER (WHERE NOT isnan(alcohol)) AS alcohol
  FROM wine_samples
)
SELECT w.sample_id,
       [CASE WHEN w.fixed_acidity IS NULL OR isnan(w.fixed_acidity) THEN m.fixed_acidity ELSE w.fixed_acidity END,
         CASE WHEN w.volatile_acidity IS NULL OR isnan(w.volatile_acidity) THEN m.volatile_acidity ELSE w.volatile_acidity END,
         CASE WHEN w.citric_acid IS NULL OR isnan(w.citric_acid) THEN m.citric_acid ELSE w.citric_acid END,
         CASE WHEN w.residual_sugar IS NULL OR isnan(w.residual_sugar) THEN m.residual_sugar ELSE w.residual_sugar END,
         CASE WHEN w.chlorides IS NULL OR isnan(w.chlorides) THEN m.chlorides ELSE w.chlorides END,
         CASE WHEN w.free_sulfur_dioxide IS NULL OR isnan(w.free_sulfur_dioxide) THEN m.free_sulfur_dioxide ELSE w.free_sulfur_dioxide END,
         CASE WHEN w.total_sulfur_dioxide IS NULL OR isnan(w.total_sulfur_dioxide) THEN m.total_sulfur_dioxide ELSE w.total_sulfur_dioxide END,
         CASE WHEN w.density IS NULL OR isnan(w.density) THEN m.density ELSE w.density END,
         CASE WHEN w.ph IS NULL OR isnan(w.ph) THEN m.ph ELSE w.ph END,
         CASE WHEN w.sulphates IS NULL OR isnan(w.sulphates) THEN m.sulphates ELSE w.sulphates END,
         CASE WHEN w.alcohol IS NULL OR isnan(w.alcohol) THEN m.alcohol ELSE w.alcohol END] AS features
FROM wine_samples w CROSS JOIN m
