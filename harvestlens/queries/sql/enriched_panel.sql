WITH trends AS ({group_yield_trends})
SELECT record_id, region_name, crop_type, k.crop_year, k.crop_year - 1996 AS year_since_start, decade, is_recent,
       (dense_rank() OVER (ORDER BY region_name) - 1)::INT AS region_code,
       regional_avg_yield, r.growth_rate AS region_growth_rate,
       (dense_rank() OVER (ORDER BY crop_type) - 1)::INT AS crop_code,
       crop_avg_yield, c.growth_rate AS crop_trend, (k.area_ha IS NULL)::INT AS area_was_missing, area_filled
FROM ({keyed_harvests}) k
JOIN ({time_features}) USING (record_id)
JOIN ({yield_baselines}) USING (record_id)
JOIN (SELECT record_id, area_ha AS area_filled FROM ({clean_panel})) USING (record_id)
JOIN trends r ON r.dimension = 'region' AND r.category_name = region_name AND r.crop_year = k.crop_year
JOIN trends c ON c.dimension = 'crop' AND c.category_name = crop_type AND c.crop_year = k.crop_year
