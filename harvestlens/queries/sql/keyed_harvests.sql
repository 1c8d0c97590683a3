SELECT *
FROM ({finite_harvests})
WHERE region_name IS NOT NULL AND crop_type IS NOT NULL AND crop_year IS NOT NULL
