SELECT DISTINCT revision_id, record_id, region_name, crop_type, crop_year,
       (if(isfinite(yield_kgha), yield_kgha, 0) - regional_avg_yield) / regional_yield_std AS yield_anomaly,
       if(round(yield_anomaly, 12) < -1.5, 2, 1) AS risk_label
FROM harvest_revisions JOIN ({regional_baselines}) USING (region_name)
WHERE NOT withdrawn AND crop_type IS NOT NULL AND crop_year IS NOT NULL AND round(yield_anomaly, 12) < -0.5
