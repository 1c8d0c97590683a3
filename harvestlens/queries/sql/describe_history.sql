WITH numbers AS (SELECT * EXCLUDE (record_id, region_name, crop_type) FROM ({model_features}))
SELECT * FROM ({described_numbers})
