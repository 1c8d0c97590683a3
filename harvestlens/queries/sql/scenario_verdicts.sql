WITH classes AS (
    SELECT request_id, unnest(['boosted', 'forest']) AS model_name,
           unnest([boosted_risk, forest_risk]) AS predicted_risk
    FROM ({answer_scenarios})
    WHERE status = 'ok'
)
SELECT DISTINCT request_id, model_name, region_name, crop_type, crop_year, predicted_risk,
       ['Low Risk', 'Medium Risk', 'High Risk'][predicted_risk + 1] AS risk_category,
       ['#28a745', '#fd7e14', '#dc3545'][predicted_risk + 1] AS risk_color,
       ['🟢', '🟡', '🔴'][predicted_risk + 1] AS risk_marker
FROM classes JOIN scenario_requests USING (request_id)
