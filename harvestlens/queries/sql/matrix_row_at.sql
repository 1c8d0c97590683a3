WITH numbered AS (
    SELECT row_number() OVER (ORDER BY sample_id) - 1 AS row_position, count(*) OVER () AS size, *
    FROM ({score_matrix}) WHERE model_name = 'boosted'
)
SELECT row_position, sample_id, predicted_risk,
       ['Low Risk', 'Medium Risk', 'High Risk'][predicted_risk + 1] AS risk_category
FROM numbered
WHERE row_position IN (0, size // 2, size - 1)
