SELECT feature,
       avg(abs(contribution)) FILTER (risk_class = 0) AS importance_0,
       avg(abs(contribution)) FILTER (risk_class = 1) AS importance_1,
       avg(abs(contribution)) FILTER (risk_class = 2) AS importance_2,
       importance_0 + importance_1 + importance_2 AS total_importance,
       (row_number() OVER (ORDER BY round(total_importance, 9) DESC, feature_no))::INT AS importance_rank
FROM ({shapley_attributions}) JOIN ({feature_names}) USING (feature)
GROUP BY feature, feature_no
