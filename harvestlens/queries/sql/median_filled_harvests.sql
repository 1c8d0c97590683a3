SELECT * REPLACE (
    coalesce(area_ha, median(area_ha) OVER ()) AS area_ha,
    coalesce(production_kg, median(production_kg) OVER ()) AS production_kg,
    coalesce(yield_kgha, median(yield_kgha) OVER ()) AS yield_kgha
)
FROM ({keyed_harvests})
