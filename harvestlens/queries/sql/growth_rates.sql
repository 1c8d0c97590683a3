SELECT record_id,
       coalesce(yield_kgha / nullif(lag(yield_kgha) OVER series, 0) - 1, 0) AS yield_growth_rate,
       coalesce(production_kg / nullif(lag(production_kg) OVER series, 0) - 1, 0) AS production_growth_rate,
       coalesce(area_ha / nullif(lag(area_ha) OVER series, 0) - 1, 0) AS area_growth_rate,
       sign(yield_growth_rate)::DOUBLE AS yield_trend_direction
FROM ({clean_panel})
WINDOW series AS (PARTITION BY region_name, crop_type ORDER BY crop_year, record_id)
