WITH history AS MATERIALIZED ({model_features}),
questions AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT DISTINCT region_name FROM history),
         (SELECT DISTINCT crop_type FROM history),
         (SELECT DISTINCT crop_year FROM history)
),
inputs AS ({filled_questions})
SELECT region_name, crop_type, crop_year, boosted_risk, forest_risk, boosted_risk AS risk_level, risk_category
FROM questions JOIN ({predicted_classes}) USING (id)
