SELECT crop_year, region_name,
       avg(risk_level) FILTER (crop_type = 'Barley') AS barley,
       avg(risk_level) FILTER (crop_type = 'Maize') AS maize,
       avg(risk_level) FILTER (crop_type = 'Millet') AS millet,
       avg(risk_level) FILTER (crop_type = 'Oats') AS oats,
       avg(risk_level) FILTER (crop_type = 'Sorghum') AS sorghum,
       avg(risk_level) FILTER (crop_type = 'Teff') AS teff,
       avg(risk_level) FILTER (crop_type = 'Wheat') AS wheat,
       avg(risk_level) FILTER (crop_type NOT IN ('Barley', 'Maize', 'Millet', 'Oats', 'Sorghum', 'Teff', 'Wheat'))
           AS other_crops
FROM ({score_grid})
GROUP BY crop_year, region_name
