SELECT record_id, region_name, regional_yield_std,
       coalesce((yield_kgha - regional_avg_yield) / regional_yield_std, 0) AS yield_anomaly,
       CASE WHEN round(yield_anomaly, 12) >= -0.5 THEN 0
            WHEN round(yield_anomaly, 12) >= -1.5 THEN 1 ELSE 2 END AS risk_label
FROM ({reported_harvests})
JOIN ({regional_baselines}) USING (region_name)
