WITH cells (column_name, data_type, number) AS (
    SELECT 'record_id', 'bigint', if(record_id IS NULL, NULL, 0) FROM harvests
    UNION ALL SELECT 'region_name', 'string', if(region_name IS NULL, NULL, 0) FROM harvests
    UNION ALL SELECT 'crop_type', 'string', if(crop_type IS NULL, NULL, 0) FROM harvests
    UNION ALL SELECT 'crop_year', 'int', if(crop_year IS NULL, NULL, 0) FROM harvests
    UNION ALL SELECT 'area_ha', 'double', area_ha FROM harvests
    UNION ALL SELECT 'production_kg', 'double', production_kg FROM harvests
    UNION ALL SELECT 'yield_kgha', 'double', yield_kgha FROM harvests
    UNION ALL SELECT 'received_at', 'timestamp', if(received_at IS NULL, NULL, 0) FROM harvests
)
SELECT column_name, data_type, count(*) FILTER (NOT isnan(number)) AS present_count,
       count(*) - present_count AS missing_count, count(*) FILTER (isinf(number)) AS infinite_count,
       (sum(missing_count) OVER ())::BIGINT AS total_missing
FROM cells
GROUP BY column_name, data_type
