SELECT record_id,
       avg(yield_kgha) OVER (PARTITION BY region_name) AS regional_avg_yield,
       avg(yield_kgha) OVER (PARTITION BY crop_type) AS crop_avg_yield,
       avg(yield_kgha) OVER (PARTITION BY region_name, crop_type) AS region_crop_avg_yield,
       yield_kgha - crop_avg_yield AS yield_deviation_from_crop,
       coalesce(yield_kgha / nullif(regional_avg_yield, 0), 1) AS yield_ratio
FROM ({reported_harvests})
