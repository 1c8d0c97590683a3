SELECT sample_id, risk_label, count(*) OVER (PARTITION BY risk_label) AS class_rows,
       count(*) OVER () / (count(DISTINCT risk_label) OVER () * class_rows) AS class_weight
FROM feature_matrix
WHERE risk_label IN (0, 1, 2)
