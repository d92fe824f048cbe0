-- Train or holdout for each distinct sample by the keyed md5 hash.
SELECT DISTINCT sample_id, CASE WHEN substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' ELSE 'holdout' END AS side FROM wine_samples
