WITH inputs AS MATERIALIZED (SELECT request_id AS id, * FROM ({build_scenarios}))
SELECT id AS request_id, feature, feature_no, vector[feature_no] AS feature_value
FROM ({feature_vectors}), ({feature_names})
