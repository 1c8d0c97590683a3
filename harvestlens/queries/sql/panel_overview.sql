SELECT count(*) AS record_count, (SELECT count(*) FROM (DESCRIBE harvests))::INT AS column_count,
       count(DISTINCT region_name) AS region_count, count(DISTINCT crop_type) AS crop_count,
       count(DISTINCT crop_year) AS year_count
FROM harvests
