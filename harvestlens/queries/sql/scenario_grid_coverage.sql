WITH keyed AS ({keyed_harvests})
SELECT region_name, crop_type, crop_year, count(record_id) AS record_count,
       sum(record_count) OVER (PARTITION BY region_name, crop_type) > 0 AS pair_observed
FROM (SELECT DISTINCT region_name FROM keyed)
CROSS JOIN (SELECT DISTINCT crop_type FROM keyed)
CROSS JOIN (SELECT DISTINCT crop_year FROM keyed)
LEFT JOIN keyed USING (region_name, crop_type, crop_year)
GROUP BY region_name, crop_type, crop_year
