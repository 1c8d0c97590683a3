WITH derived AS (
    SELECT *,
           (dense_rank() OVER (ORDER BY region_name) - 1)::INT AS region_code,
           (dense_rank() OVER (ORDER BY crop_type) - 1)::INT AS crop_code,
           lag(yield_kgha) OVER series AS previous_yield,
           yield_kgha / nullif(previous_yield, 0) - 1 AS yield_growth_rate,
           production_kg / nullif(lag(production_kg) OVER series, 0) - 1 AS production_growth_rate,
           production_kg / nullif(area_ha, 0) AS area_efficiency,
           avg(yield_kgha) OVER same_region AS regional_avg_yield,
           avg(yield_kgha) OVER (PARTITION BY crop_type) AS crop_avg_yield,
           if(min(yield_kgha) OVER same_region < max(yield_kgha) OVER same_region,
              (yield_kgha - regional_avg_yield) / stddev_samp(yield_kgha) OVER same_region, NULL) AS yield_anomaly,
           avg(yield_kgha) OVER (series ROWS 2 PRECEDING) AS rolling_yield_3yr,
           stddev_samp(yield_kgha) OVER (series ROWS 2 PRECEDING) AS yield_stability,
           area_efficiency AS production_area_ratio,
           if(previous_yield = 0 AND yield_kgha <> 0, NULL,
              -0.4 * coalesce(yield_anomaly, 0) - 0.3 * coalesce(yield_growth_rate, 0)
              - 0.3 * coalesce(rolling_yield_3yr, 0)) AS warning_score
    FROM records
    WINDOW series AS (PARTITION BY region_name, crop_type ORDER BY crop_year, record_id),
           same_region AS (PARTITION BY region_name)
),
filled AS (
    SELECT record_id, region_name, crop_type, region_code, crop_code, crop_year, area_ha, production_kg,
           coalesce(yield_growth_rate, median(yield_growth_rate) OVER ()) AS yield_growth_rate,
           coalesce(production_growth_rate, median(production_growth_rate) OVER ()) AS production_growth_rate,
           coalesce(area_efficiency, median(area_efficiency) OVER ()) AS area_efficiency,
           coalesce(regional_avg_yield, median(regional_avg_yield) OVER ()) AS regional_avg_yield,
           coalesce(crop_avg_yield, median(crop_avg_yield) OVER ()) AS crop_avg_yield,
           coalesce(yield_anomaly, median(yield_anomaly) OVER ()) AS yield_anomaly,
           coalesce(rolling_yield_3yr, median(rolling_yield_3yr) OVER ()) AS rolling_yield_3yr,
           coalesce(yield_stability, median(yield_stability) OVER ()) AS yield_stability,
           coalesce(production_area_ratio, median(production_area_ratio) OVER ()) AS production_area_ratio,
           coalesce(warning_score, median(warning_score) OVER ()) AS warning_score
    FROM derived
)
SELECT *, CASE WHEN round(yield_anomaly, 12) >= -0.5 THEN 0
            WHEN round(yield_anomaly, 12) >= -1.5 THEN 1 ELSE 2 END AS risk_label
FROM filled
