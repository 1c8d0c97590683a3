WITH coded AS (
    SELECT *, (dense_rank() OVER (ORDER BY region_name) - 1)::INT AS region_code,
           (dense_rank() OVER (ORDER BY crop_type) - 1)::INT AS crop_code
    FROM ({clean_panel})
)
SELECT record_id, region_name, crop_type, region_code, crop_code, crop_year, area_ha, production_kg,
       year_since_start, is_recent, post_policy, yield_anomaly, yield_ratio, yield_deviation_from_crop,
       regional_avg_yield, crop_avg_yield, region_crop_avg_yield, yield_growth_rate, production_growth_rate,
       area_growth_rate, yield_trend_direction, rolling_yield_3yr, rolling_yield_5yr, yield_stability,
       rolling_production_3yr, area_efficiency, production_area_ratio, relative_efficiency,
       region_production_share, crop_share_in_region, productive_years, warning_score, area_missing_flag,
       risk_label
FROM coded
JOIN ({time_features}) USING (record_id, crop_year)
JOIN ({yield_baselines}) USING (record_id)
JOIN ({anomaly_labels}) USING (record_id, region_name)
JOIN ({growth_rates}) USING (record_id)
JOIN ({rolling_trends}) USING (record_id)
JOIN ({efficiency_features}) USING (record_id)
JOIN ({production_shares}) USING (record_id)
JOIN ({composite_warning_score}) USING (record_id)
WHERE production_kg > 0
