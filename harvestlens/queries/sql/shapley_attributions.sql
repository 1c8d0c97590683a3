WITH inputs AS MATERIALIZED ({filled_matrix})
SELECT * EXCLUDE (feature_no) RENAME (id AS sample_id) FROM ({shapley_values})
