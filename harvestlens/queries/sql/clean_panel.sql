WITH from_series AS (
    SELECT * REPLACE (coalesce(area_ha, median(area_ha) OVER (PARTITION BY region_name, crop_type)) AS area_ha)
    FROM ({reported_harvests})
)
SELECT * REPLACE (coalesce(area_ha, (SELECT median(area_ha) FROM from_series)) AS area_ha),
       (from_series.area_ha IS NULL)::INT AS area_missing_flag
FROM from_series
