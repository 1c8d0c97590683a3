WITH records AS MATERIALIZED ({median_filled_harvests})
SELECT labeled.*, coalesce(records.production_kg = 0 AND yield_kgha = 0, false) AS no_output
FROM ({labeled_records}) AS labeled JOIN records USING (record_id)
