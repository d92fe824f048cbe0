-- The first five samples by sample_id.
SELECT * FROM wine_samples ORDER BY sample_id LIMIT 5
