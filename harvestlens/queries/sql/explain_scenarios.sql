WITH inputs AS MATERIALIZED (SELECT request_id AS id, * FROM ({build_scenarios}))
SELECT * RENAME (id AS request_id) FROM ({waterfall_steps})
