SELECT region_name, crop_type, crop_year, risk_category FROM ({score_grid}) WHERE risk_level = 2
