-- For each leaf and each feature on its path: the values that pass, and the share of cover that does.
WITH RECURSIVE steps AS (
    SELECT left_id AS child_id, node_id, feature, '-inf'::DOUBLE AS above, threshold AS up_to, cover
    FROM tree_nodes WHERE feature <> 'leaf'
    UNION ALL
    SELECT right_id, node_id, feature, threshold, 'inf'::DOUBLE, cover FROM tree_nodes WHERE feature <> 'leaf'
),
ancestry AS (
    SELECT node_id AS leaf_id, node_id AS child_id FROM tree_nodes WHERE feature = 'leaf'
    UNION ALL
    SELECT leaf_id, node_id FROM ancestry JOIN steps USING (child_id)
)
SELECT leaf_id, feature_no, max(above) AS above, min(up_to) AS up_to, product(child.cover / steps.cover) AS share
FROM ancestry
JOIN steps USING (child_id)
JOIN ({feature_names}) USING (feature)
JOIN tree_nodes child ON child.node_id = child_id
GROUP BY ALL
