SELECT region_name, count(*) AS record_count, max(crop_year) AS latest_year,
       avg(yield_kgha) AS regional_avg_yield,
       if(count(DISTINCT yield_kgha) > 1, stddev_samp(yield_kgha), NULL) AS regional_yield_std,
       regional_avg_yield - 0.5 * regional_yield_std AS medium_below,
       regional_avg_yield - 1.5 * regional_yield_std AS high_below
FROM ({reported_harvests})
GROUP BY region_name
