WITH inputs AS MATERIALIZED ({filled_matrix}),
totals AS (
    SELECT id, round_no, sum(sum(score_0)) OVER so_far AS total_0, sum(sum(score_1)) OVER so_far AS total_1,
           sum(sum(score_2)) OVER so_far AS total_2
    FROM ({reached_leaves})
    WHERE model_name = 'boosted'
    GROUP BY id, round_no
    WINDOW so_far AS (PARTITION BY id ORDER BY round_no)
),
labeled AS (SELECT totals.*, risk_label FROM totals JOIN inputs USING (id) WHERE risk_label IN (0, 1, 2))
SELECT round_no,
       avg(ln(exp(total_0) + exp(total_1) + exp(total_2)) - [total_0, total_1, total_2][risk_label + 1]) AS log_loss,
       avg((risk_label = CASE WHEN total_0 >= greatest(total_1, total_2) THEN 0
                              WHEN total_1 >= total_2 THEN 1 ELSE 2 END)::INT) AS accuracy
FROM (SELECT DISTINCT round_no FROM tree_nodes WHERE model_name = 'boosted')
LEFT JOIN labeled USING (round_no)
GROUP BY round_no
