-- The breakdown of the boosted model's class for each row of `inputs`.
SELECT id, feature, boosted_risk AS predicted_risk, feature_value, contribution, base_value,
       (row_number() OVER by_impact)::INT AS impact_rank,
       base_value + sum(contribution) OVER by_impact AS running_total
FROM ({shapley_values}) JOIN ({predicted_classes}) USING (id)
WHERE risk_class = boosted_risk
WINDOW by_impact AS (PARTITION BY id ORDER BY round(abs(contribution), 9) DESC, feature_no)
