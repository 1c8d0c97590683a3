-- Both models' classes for each row of `inputs`.
SELECT id, max(predicted_risk) FILTER (model_name = 'boosted') AS boosted_risk,
       max(predicted_risk) FILTER (model_name = 'forest') AS forest_risk,
       ['Low Risk', 'Medium Risk', 'High Risk'][boosted_risk + 1] AS risk_category
FROM ({class_totals})
GROUP BY id
