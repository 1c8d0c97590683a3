WITH keyed AS (
    SELECT region_name, crop_type, crop_year, min(record_id) AS record_id FROM ({keyed_harvests}) GROUP BY ALL
),
first_of_year AS (
    SELECT * FROM keyed QUALIFY 1 = row_number() OVER (PARTITION BY crop_year ORDER BY region_name, crop_type)
),
asked AS (
    SELECT DISTINCT request_id, region_name AS asked_region, crop_type AS asked_crop, crop_year AS asked_year
    FROM scenario_requests WHERE crop_year IS NOT NULL
),
candidates AS (
    SELECT *, if(crop_type = asked_crop, 'series', 'region') AS tier
    FROM asked JOIN keyed ON region_name = asked_region
    UNION ALL
    SELECT *, 'panel' FROM (SELECT * FROM asked ANTI JOIN keyed ON region_name = asked_region), first_of_year
)
SELECT request_id, tier, record_id AS source_record_id, region_name AS source_region, crop_type AS source_crop,
       crop_year AS source_year, crop_year::BIGINT - asked_year AS year_gap
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY tier <> 'series', abs(year_gap), crop_year, region_name, crop_type, record_id
)
