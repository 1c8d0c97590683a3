WITH kept AS ({clean_panel_median})
SELECT 'year' AS dimension, crop_year::VARCHAR AS choice, row_number() OVER (ORDER BY crop_year DESC) AS display_order
FROM kept GROUP BY crop_year
UNION ALL
SELECT 'region', region_name, row_number() OVER (ORDER BY region_name) FROM kept GROUP BY region_name
UNION ALL
SELECT 'crop', crop_type, row_number() OVER (ORDER BY crop_type) FROM kept GROUP BY crop_type
