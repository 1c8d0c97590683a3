WITH counts AS MATERIALIZED (
    SELECT model_name, risk_class,
           (sum(sample_count) FILTER (actual_risk = risk_class))::BIGINT AS n,
           sum(sample_count) FILTER (actual_risk = risk_class AND predicted_risk = risk_class) AS hits,
           coalesce(hits / nullif(sum(sample_count) FILTER (predicted_risk = risk_class), 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(sum(sample_count) FILTER (actual_risk = predicted_risk) / nullif(sum(sample_count), 0), 0)
               AS accuracy
    FROM ({confusion_matrix}), (VALUES (0), (1), (2)) classes (risk_class)
    GROUP BY model_name, risk_class
)
SELECT model_name, ['Low Risk', 'Medium Risk', 'High Risk'][risk_class + 1] AS report_line,
       p AS precision_score, r AS recall_score, f AS f1_score, n AS support, accuracy
FROM counts
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, accuracy FROM counts GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted avg', sum(n * p) / greatest(sum(n), 1), sum(n * r) / greatest(sum(n), 1),
       sum(n * f) / greatest(sum(n), 1), sum(n)::BIGINT, accuracy
FROM counts GROUP BY ALL
