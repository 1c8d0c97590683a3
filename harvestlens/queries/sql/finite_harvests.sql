SELECT record_id, region_name, crop_type, crop_year,
       if(isfinite(area_ha), area_ha, NULL) AS area_ha,
       if(isfinite(production_kg), production_kg, NULL) AS production_kg,
       if(isfinite(yield_kgha), yield_kgha, NULL) AS yield_kgha
FROM harvests
