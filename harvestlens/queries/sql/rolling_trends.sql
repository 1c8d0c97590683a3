SELECT record_id,
       avg(yield_kgha) OVER (series ROWS 2 PRECEDING) AS rolling_yield_3yr,
       avg(yield_kgha) OVER (series ROWS 4 PRECEDING) AS rolling_yield_5yr,
       coalesce(stddev_samp(yield_kgha) OVER (series ROWS 2 PRECEDING), 0) AS yield_stability,
       avg(production_kg) OVER (series ROWS 2 PRECEDING) AS rolling_production_3yr,
       count(*) FILTER (yield_kgha > 0) OVER series AS productive_years
FROM ({reported_harvests})
WINDOW series AS (PARTITION BY region_name, crop_type ORDER BY crop_year, record_id)
