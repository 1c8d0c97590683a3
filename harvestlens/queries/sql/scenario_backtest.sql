WITH questions AS MATERIALIZED (
    SELECT record_id AS id, region_name, crop_type, crop_year, risk_label
    FROM ({model_features})
    QUALIFY crop_year = max(crop_year) OVER ()
),
earlier AS (SELECT * FROM harvests WHERE crop_year < (SELECT max(crop_year) FROM questions)),
history AS MATERIALIZED (WITH harvests AS (SELECT * FROM earlier) SELECT * FROM ({model_features})),
inputs AS MATERIALIZED ({filled_questions})
SELECT id AS record_id, region_name, crop_type, risk_label AS actual_risk, source_record_id,
       boosted_risk AS predicted_risk
FROM questions LEFT JOIN inputs USING (id) LEFT JOIN ({predicted_classes}) USING (id)
