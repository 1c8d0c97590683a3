SELECT region_name, crop_year, count(*) AS record_count, count(DISTINCT crop_type) AS crop_count,
       coalesce(sum(area_ha), 0) AS reported_area_ha
FROM ({reported_harvests})
GROUP BY region_name, crop_year
HAVING bool_and(production_kg = 0 AND yield_kgha = 0)
