-- The leaf that each row of `inputs` reaches in each tree.
WITH RECURSIVE vectors AS MATERIALIZED ({feature_vectors}),
tests AS MATERIALIZED (SELECT * FROM tree_nodes JOIN ({feature_names}) USING (feature)),
walk AS (
    SELECT id, node_id FROM vectors, tree_nodes WHERE is_root
    UNION ALL
    SELECT id, if(vector[feature_no] <= threshold, left_id, right_id)
    FROM walk JOIN tests USING (node_id) JOIN vectors USING (id)
)
SELECT id, model_name, round_no, score_0, score_1, score_2
FROM walk JOIN tree_nodes USING (node_id)
WHERE feature = 'leaf'
