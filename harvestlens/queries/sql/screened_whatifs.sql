WITH history AS MATERIALIZED ({model_features})
SELECT DISTINCT whatif_id,
       CASE WHEN region_code IS NULL THEN 'unknown_region' WHEN crop_code IS NULL THEN 'unknown_crop'
            WHEN w.crop_year < min_year OR w.crop_year > max_year THEN 'bad_year'
            WHEN isfinite(w.area_ha) AND w.area_ha < 0 THEN 'negative_amount'
            WHEN isfinite(w.production_kg) AND w.production_kg < 0 THEN 'negative_amount'
            ELSE 'ok' END AS status,
       region_code, crop_code, coalesce(w.crop_year, max_year) AS crop_year,
       if(isfinite(w.area_ha), w.area_ha, d.area_ha) AS area_ha,
       if(isfinite(w.production_kg), w.production_kg, d.production_kg) AS production_kg,
       if(isfinite(w.yield_growth_rate), w.yield_growth_rate, d.yield_growth_rate) AS yield_growth_rate,
       if(isfinite(w.production_growth_rate), w.production_growth_rate, d.production_growth_rate)
           AS production_growth_rate,
       if(isfinite(w.area_efficiency), w.area_efficiency, d.area_efficiency) AS area_efficiency,
       if(isfinite(w.regional_avg_yield), w.regional_avg_yield, d.regional_avg_yield) AS regional_avg_yield,
       if(isfinite(w.crop_avg_yield), w.crop_avg_yield, d.crop_avg_yield) AS crop_avg_yield,
       if(isfinite(w.yield_anomaly), w.yield_anomaly, d.yield_anomaly) AS yield_anomaly,
       if(isfinite(w.rolling_yield_3yr), w.rolling_yield_3yr, d.rolling_yield_3yr) AS rolling_yield_3yr,
       if(isfinite(w.yield_stability), w.yield_stability, d.yield_stability) AS yield_stability,
       if(isfinite(w.production_area_ratio), w.production_area_ratio, d.production_area_ratio)
           AS production_area_ratio,
       if(isfinite(w.warning_score), w.warning_score, d.warning_score) AS warning_score
FROM whatif_requests w
LEFT JOIN (SELECT DISTINCT region_name, region_code FROM history) USING (region_name)
LEFT JOIN (SELECT DISTINCT crop_type, crop_code FROM history) USING (crop_type)
CROSS JOIN ({input_defaults}) d
