WITH latest AS (SELECT * FROM ({score_grid}) QUALIFY crop_year = max(crop_year) OVER ()),
drawable AS (SELECT region_name FROM ({outlines}) WHERE geometry_type IS NOT NULL AND region_name IS NOT NULL)
SELECT region_name, crop_year, avg(risk_level) AS avg_risk,
       CASE WHEN avg_risk >= 1.5 THEN 'High Risk' WHEN avg_risk >= 0.5 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_category,
       row_number() OVER (ORDER BY avg_risk DESC, region_name) AS risk_rank,
       coalesce(list(crop_type ORDER BY crop_type) FILTER (risk_level = 2), []) AS high_risk_crops,
       region_name IN (SELECT region_name FROM drawable) AS has_boundary
FROM latest
GROUP BY region_name, crop_year
