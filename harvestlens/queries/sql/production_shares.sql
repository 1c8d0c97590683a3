SELECT record_id,
       sum(production_kg) OVER (PARTITION BY crop_year) AS national_production_year,
       sum(production_kg) OVER (PARTITION BY region_name, crop_year) AS region_year_production,
       coalesce(production_kg / nullif(national_production_year, 0), 0) AS region_production_share,
       coalesce(production_kg / nullif(region_year_production, 0), 0) AS crop_share_in_region
FROM ({reported_harvests})
