WITH staged AS (
    SELECT 'extended_all' AS stage, risk_label FROM ({anomaly_labels})
    UNION ALL SELECT 'extended_kept', risk_label FROM ({extended_features})
    UNION ALL SELECT 'model', risk_label FROM ({model_features})
)
SELECT stage, risk_label, ['Low Risk', 'Medium Risk', 'High Risk'][risk_label + 1] AS risk_category,
       count(staged.stage) AS record_count,
       coalesce(record_count / nullif(sum(record_count) OVER (PARTITION BY stage), 0), 0) AS record_share
FROM (VALUES ('extended_all'), ('extended_kept'), ('model')) stages (stage)
CROSS JOIN (VALUES (0), (1), (2)) classes (risk_label)
LEFT JOIN staged USING (stage, risk_label)
GROUP BY stage, risk_label
