SELECT region_name, count(*) AS record_count, count(*) FILTER (risk_label = 2) AS high_risk_records,
       avg(risk_label) AS avg_risk,
       CASE WHEN avg_risk >= 1.5 THEN 'High Risk' WHEN avg_risk >= 0.5 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_category,
       row_number() OVER (ORDER BY avg_risk DESC, region_name) AS risk_rank
FROM ({anomaly_labels})
GROUP BY region_name
