SELECT crop_year, region_name, avg(risk_level) AS avg_risk,
       CASE WHEN avg_risk >= 1.5 THEN 'High Risk' WHEN avg_risk >= 0.5 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_category,
       row_number() OVER (PARTITION BY crop_year ORDER BY avg_risk DESC, region_name) AS risk_rank
FROM ({score_grid})
GROUP BY crop_year, region_name
