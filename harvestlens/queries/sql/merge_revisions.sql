SELECT record_id, region_name, crop_type, crop_year,
       if(isfinite(area_ha), area_ha, NULL) AS area_ha,
       if(isfinite(production_kg), production_kg, NULL) AS production_kg,
       if(isfinite(yield_kgha), yield_kgha, NULL) AS yield_kgha,
       revision_id
FROM harvest_revisions
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND NOT withdrawn
UNION ALL
SELECT *, NULL FROM ({finite_harvests}) ANTI JOIN harvest_revisions USING (record_id)
