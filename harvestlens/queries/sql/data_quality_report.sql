SELECT k.region_name,
       count(*) AS record_count,
       count(*) - count(k.area_ha) AS area_missing,
       count(*) - count(k.production_kg) AS production_missing,
       count(*) - count(k.yield_kgha) AS yield_missing,
       count(*) FILTER (isinf(h.area_ha) OR isinf(h.production_kg) OR isinf(h.yield_kgha)) AS infinite_rows,
       count(*) FILTER (k.production_kg = 0 AND k.area_ha <> 0) AS zero_production_with_area,
       count(*) FILTER (k.production_kg = 0 AND k.yield_kgha = 0) AS zero_pairs,
       count(*) FILTER ((k.production_kg = 0) <> (k.yield_kgha = 0)) AS zero_mismatches
FROM ({keyed_harvests}) k
JOIN harvests h USING (record_id)
GROUP BY ALL
