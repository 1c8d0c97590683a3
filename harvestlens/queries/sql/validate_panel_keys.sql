SELECT record_id,
       if(area_ha IS NOT DISTINCT FROM first_value(area_ha) OVER same_key
          AND production_kg IS NOT DISTINCT FROM first_value(production_kg) OVER same_key
          AND yield_kgha IS NOT DISTINCT FROM first_value(yield_kgha) OVER same_key,
          'copy', 'conflict') AS problem,
       first_value(record_id) OVER same_key AS first_record_id,
       count(*) OVER (PARTITION BY region_name, crop_type, crop_year) AS key_rows
FROM ({keyed_harvests})
WINDOW same_key AS (PARTITION BY region_name, crop_type, crop_year ORDER BY record_id)
QUALIFY record_id <> first_record_id
UNION ALL
SELECT record_id, 'null_key', NULL, NULL
FROM harvests
WHERE region_name IS NULL OR crop_type IS NULL OR crop_year IS NULL
