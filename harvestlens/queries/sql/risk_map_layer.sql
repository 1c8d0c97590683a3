WITH first_outlines AS (
    SELECT * FROM ({outlines})
    WHERE geometry_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY boundary_file_id, feature_no) = 1
)
SELECT * FROM ({publish_risk_map}) LEFT JOIN first_outlines USING (region_name)
