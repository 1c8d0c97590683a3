SELECT record_id, crop_year, crop_year - min(crop_year) OVER () AS year_since_start,
       (floor(crop_year / 10) * 10)::INT AS decade,
       (crop_year >= 2010)::INT AS is_recent, (crop_year >= 2005)::INT AS post_policy
FROM ({keyed_harvests})
