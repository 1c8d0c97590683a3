WITH inputs AS MATERIALIZED ({filled_matrix})
SELECT * RENAME (id AS sample_id) FROM ({waterfall_steps})
