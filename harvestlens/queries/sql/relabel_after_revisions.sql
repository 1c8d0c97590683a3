WITH merged AS ({merge_revisions}),
old_labels AS (SELECT record_id, risk_label AS old_label FROM ({anomaly_labels})),
new_labels AS (
    WITH harvests AS (SELECT * FROM merged)
    SELECT record_id, risk_label AS new_label FROM ({anomaly_labels})
)
SELECT record_id, old_label, new_label,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed'
            WHEN new_label > old_label THEN 'raised' ELSE 'lowered' END AS change_kind,
       record_id IN (SELECT record_id FROM harvest_revisions) AS was_revised
FROM old_labels FULL JOIN new_labels USING (record_id)
WHERE old_label IS DISTINCT FROM new_label
