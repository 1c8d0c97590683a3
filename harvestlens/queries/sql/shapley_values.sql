-- The boosted model's Shapley values for each row of `inputs`, by the sum over all subsets. Sets of the
-- features on a leaf's path are bit masks: `passed` for those a row passes, `known` for the subset.
WITH leaves AS (
    SELECT node_id AS leaf_id, unnest([0, 1, 2]) AS risk_class, unnest([score_0, score_1, score_2]) AS score
    FROM tree_nodes WHERE model_name = 'boosted' AND feature = 'leaf'
),
conditions AS MATERIALIZED (
    SELECT *, 1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY feature_no) - 1) AS flag,
           (count(*) OVER (PARTITION BY leaf_id))::INT AS size
    FROM ({leaf_conditions}) SEMI JOIN leaves USING (leaf_id)
),
subsets AS MATERIALIZED (
    SELECT leaf_id, known, product(if(known & flag = 0, share, 1)) AS unknown_share
    FROM (SELECT *, unnest(range(1 << size)) AS known FROM conditions)
    GROUP BY ALL
),
by_pattern AS MATERIALIZED (
    SELECT leaf_id, passed, feature_no,
           sum(factorial(bit_count(known)) * factorial(size - 1 - bit_count(known)) / factorial(size)
               * unknown_share * ((passed & flag <> 0)::INT / share - 1)) AS weight
    FROM conditions
    JOIN subsets USING (leaf_id)
    JOIN (SELECT leaf_id, known AS passed FROM subsets) USING (leaf_id)
    WHERE known & flag = 0 AND known & passed = known
    GROUP BY ALL
),
cells AS MATERIALIZED (
    SELECT id, feature, feature_no, vector[feature_no] AS feature_value FROM ({feature_vectors}), ({feature_names})
),
patterns AS (
    SELECT id, leaf_id,
           bit_or(if(coalesce(feature_value > above AND feature_value <= up_to, isinf(up_to)), flag, 0)) AS passed
    FROM cells JOIN conditions USING (feature_no)
    GROUP BY ALL
),
summed AS (
    SELECT id, risk_class, feature_no, sum(weight * score) AS contribution
    FROM patterns JOIN by_pattern USING (leaf_id, passed) JOIN leaves USING (leaf_id)
    WHERE score <> 0
    GROUP BY ALL
),
bases AS (
    SELECT risk_class, sum(score * coalesce(unknown_share, 1)) AS base_value
    FROM leaves LEFT JOIN (SELECT * FROM subsets WHERE known = 0) USING (leaf_id)
    GROUP BY ALL
)
SELECT id, risk_class, feature, feature_no, feature_value, coalesce(contribution, 0) AS contribution, base_value
FROM cells CROSS JOIN bases LEFT JOIN summed USING (id, risk_class, feature_no)
