WITH reported AS ({reported_harvests}),
yearly AS (
    SELECT 'region' AS dimension, region_name AS category_name, crop_year, avg(yield_kgha) AS mean_yield
    FROM reported GROUP BY ALL
    UNION ALL
    SELECT 'crop', crop_type, crop_year, avg(yield_kgha) FROM reported GROUP BY ALL
)
SELECT *, lag(crop_year) OVER by_year AS previous_year,
       mean_yield / nullif(lag(mean_yield) OVER by_year, 0) - 1 AS growth_rate
FROM yearly
WINDOW by_year AS (PARTITION BY dimension, category_name ORDER BY crop_year)
