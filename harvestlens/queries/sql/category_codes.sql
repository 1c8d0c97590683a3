WITH keyed AS ({keyed_harvests}),
categories AS (
    SELECT 'region' AS dimension, region_name AS category_name FROM keyed
    UNION
    SELECT 'crop', crop_type FROM keyed
)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY category_name) - 1)::INT AS category_code
FROM categories
