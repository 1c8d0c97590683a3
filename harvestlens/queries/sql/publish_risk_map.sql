WITH means AS (SELECT region_name, avg(predicted_risk) AS predicted_risk FROM ({score_history}) GROUP BY ALL)
SELECT *,
       CASE WHEN predicted_risk >= 1.5 THEN 'High Risk' WHEN predicted_risk >= 0.5 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_category
FROM means
