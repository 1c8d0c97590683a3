WITH history AS MATERIALIZED ({model_features}),
questions AS (SELECT DISTINCT request_id AS id, region_name, crop_type, crop_year FROM scenario_requests)
SELECT * RENAME (id AS request_id) FROM ({filled_questions})
