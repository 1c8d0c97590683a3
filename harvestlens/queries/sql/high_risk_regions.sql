SELECT region_name, avg(s.predicted_risk) AS predicted_risk, count(*) AS record_count, 'High Risk' AS risk_category
FROM ({score_history}) s
GROUP BY region_name
HAVING avg(s.predicted_risk) >= 1.5
