SELECT * FROM ({median_filled_harvests}) WHERE production_kg IS DISTINCT FROM 0 OR yield_kgha IS DISTINCT FROM 0
