WITH inputs AS MATERIALIZED (SELECT record_id AS id, * FROM ({model_features}))
SELECT record_id, region_name, crop_type, crop_year, risk_label, boosted_risk AS predicted_risk
FROM inputs JOIN ({predicted_classes}) USING (id)
