WITH inputs AS MATERIALIZED (SELECT whatif_id AS id, * FROM ({fill_whatifs}))
SELECT * RENAME (id AS whatif_id) FROM ({waterfall_steps})
