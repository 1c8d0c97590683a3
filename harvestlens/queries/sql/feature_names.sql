SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INT AS feature_no
FROM (SELECT [
    'region_code', 'crop_code', 'crop_year', 'area_ha', 'production_kg', 'yield_growth_rate',
    'production_growth_rate', 'area_efficiency', 'regional_avg_yield', 'crop_avg_yield', 'yield_anomaly',
    'rolling_yield_3yr', 'yield_stability', 'production_area_ratio', 'warning_score'
] AS names)
