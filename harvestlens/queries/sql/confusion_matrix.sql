WITH scored AS (
    SELECT sample_id, model_name, risk_label AS actual_risk, predicted_risk
    FROM ({score_matrix}) JOIN feature_matrix USING (sample_id)
)
SELECT model_name, actual_risk, predicted_risk, count(sample_id) AS sample_count
FROM (VALUES ('boosted'), ('forest')) models (model_name)
CROSS JOIN (VALUES (0), (1), (2)) actual (actual_risk)
CROSS JOIN (VALUES (0), (1), (2)) predicted (predicted_risk)
LEFT JOIN scored USING (model_name, actual_risk, predicted_risk)
GROUP BY ALL
