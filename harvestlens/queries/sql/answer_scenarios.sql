WITH history AS MATERIALIZED ({model_features}),
questions AS (SELECT DISTINCT request_id AS id, region_name, crop_type, crop_year FROM scenario_requests),
inputs AS MATERIALIZED ({filled_questions})
SELECT id AS request_id,
       CASE WHEN region_name IS NULL OR region_name NOT IN (SELECT region_name FROM history) THEN 'unknown_region'
            WHEN crop_type IS NULL OR crop_type NOT IN (SELECT crop_type FROM history) THEN 'unknown_crop'
            WHEN questions.crop_year IS NULL THEN 'bad_year' ELSE 'ok' END AS status,
       source_record_id, boosted_risk, forest_risk, risk_category,
       ['#28a745', '#fd7e14', '#dc3545'][boosted_risk + 1] AS risk_color
FROM questions LEFT JOIN inputs USING (id) LEFT JOIN ({predicted_classes}) USING (id)
