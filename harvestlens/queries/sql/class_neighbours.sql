WITH inputs AS MATERIALIZED ({filled_matrix}),
points AS (SELECT id, risk_label, vector FROM inputs JOIN ({feature_vectors}) USING (id)),
pairs AS (
    SELECT a.id AS sample_id, risk_label, b.id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b USING (risk_label)
    WHERE a.id <> b.id AND risk_label IN (0, 1, 2)
)
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
       risk_label, neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
