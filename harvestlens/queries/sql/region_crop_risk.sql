WITH history AS MATERIALIZED ({model_features}),
asked AS (
    SELECT DISTINCT region_name, crop_year
    FROM scenario_requests SEMI JOIN history USING (region_name) SEMI JOIN history h USING (crop_type)
),
questions AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM asked, (SELECT DISTINCT crop_type FROM history)
),
inputs AS ({filled_questions})
SELECT region_name, crop_year, crop_type, boosted_risk AS risk_level, risk_category
FROM questions JOIN ({predicted_classes}) USING (id)
