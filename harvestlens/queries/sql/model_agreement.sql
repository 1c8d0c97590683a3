SELECT crop_year, count(*) AS cell_count,
       count(*) FILTER (boosted_risk = forest_risk) AS agreeing,
       count(*) FILTER (boosted_risk > forest_risk) AS boosted_higher,
       count(*) FILTER (boosted_risk < forest_risk) AS forest_higher,
       count(*) FILTER (abs(boosted_risk - forest_risk) = 2) AS opposite,
       agreeing / cell_count AS agreement
FROM ({score_grid})
GROUP BY crop_year
