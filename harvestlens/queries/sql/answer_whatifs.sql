WITH screened AS MATERIALIZED ({screened_whatifs}),
inputs AS (SELECT whatif_id AS id, * FROM screened WHERE status = 'ok')
SELECT whatif_id, status, boosted_risk AS predicted_risk, risk_category,
       ['Green', 'Yellow', 'Red'][boosted_risk + 1] AS alert_color
FROM screened LEFT JOIN ({predicted_classes}) ON id = whatif_id
