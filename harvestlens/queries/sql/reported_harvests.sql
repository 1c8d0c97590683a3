SELECT * REPLACE (coalesce(production_kg, 0) AS production_kg, coalesce(yield_kgha, 0) AS yield_kgha)
FROM ({keyed_harvests})
