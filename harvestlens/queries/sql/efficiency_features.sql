WITH per_hectare AS (
    SELECT *, coalesce(production_kg / nullif(area_ha, 0), 0) AS area_efficiency FROM ({clean_panel})
)
SELECT record_id, area_efficiency,
       coalesce(production_kg / nullif(area_ha * avg(yield_kgha) OVER same_region, 0), 0) AS production_area_ratio,
       avg(area_efficiency) OVER same_region AS regional_efficiency_avg,
       coalesce(area_efficiency / nullif(regional_efficiency_avg, 0), 1) AS relative_efficiency
FROM per_hectare
WINDOW same_region AS (PARTITION BY region_name)
