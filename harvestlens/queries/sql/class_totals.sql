-- Each model's totals and class for each row of `inputs`.
SELECT id, model_name, sum(score_0) AS total_0, sum(score_1) AS total_1, sum(score_2) AS total_2,
       CASE WHEN total_0 >= greatest(total_1, total_2) THEN 0 WHEN total_1 >= total_2 THEN 1 ELSE 2 END
           AS predicted_risk
FROM ({reached_leaves})
GROUP BY id, model_name
