SELECT record_id, row_number() OVER (ORDER BY region_name, crop_type, crop_year, record_id) - 1 AS row_position,
       * EXCLUDE (record_id)
FROM ({keyed_harvests})
