-- The model input for each row of `questions` (id, region_name, crop_type, crop_year), from `history`.
WITH first_of_key AS (
    SELECT * FROM history QUALIFY record_id = min(record_id) OVER (PARTITION BY region_name, crop_type, crop_year)
)
SELECT q.id, h.record_id AS source_record_id, h.region_code, c.crop_code, q.crop_year,
       area_ha, production_kg, yield_growth_rate, production_growth_rate, area_efficiency, regional_avg_yield,
       crop_avg_yield, yield_anomaly, rolling_yield_3yr, yield_stability, production_area_ratio, warning_score
FROM questions q
JOIN (SELECT DISTINCT crop_type, crop_code FROM history) c USING (crop_type)
LEFT JOIN (SELECT DISTINCT region_name, crop_type, true AS grown FROM history) USING (region_name, crop_type)
JOIN first_of_key h ON h.region_name = q.region_name AND (h.crop_type = q.crop_type OR grown IS NULL)
WHERE q.crop_year IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY q.id ORDER BY abs(h.crop_year::BIGINT - q.crop_year), h.crop_year, h.crop_type, h.record_id
)
