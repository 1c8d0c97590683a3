WITH amounts AS (
    SELECT if(isfinite(COLUMNS(*)), COLUMNS(*), NULL)
    FROM (SELECT * EXCLUDE (region_code, crop_code, crop_year, risk_label) FROM feature_matrix)
),
filled AS (
    SELECT sample_id, coalesce(COLUMNS(* EXCLUDE (sample_id)), median(COLUMNS(* EXCLUDE (sample_id))) OVER (), 0)
    FROM amounts
)
SELECT sample_id AS id, region_code, crop_code, crop_year, filled.* EXCLUDE (sample_id), risk_label
FROM feature_matrix JOIN filled USING (sample_id)
