WITH signs AS (
    SELECT record_id, -least(greatest(yield_anomaly, -3), 3) AS a, -least(greatest(yield_growth_rate, -2), 2) AS g,
           -rolling_yield_3yr AS t, yield_stability AS s
    FROM ({anomaly_labels})
    JOIN ({growth_rates}) USING (record_id)
    JOIN ({rolling_trends}) USING (record_id)
)
SELECT record_id,
       coalesce((a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0), 0.5) AS risk_anomaly,
       coalesce((g - min(g) OVER ()) / nullif(max(g) OVER () - min(g) OVER (), 0), 0.5) AS risk_growth,
       coalesce((t - min(t) OVER ()) / nullif(max(t) OVER () - min(t) OVER (), 0), 0.5) AS risk_trend,
       coalesce((s - min(s) OVER ()) / nullif(max(s) OVER () - min(s) OVER (), 0), 0.5) AS risk_stability,
       0.35 * risk_anomaly + 0.25 * risk_growth + 0.25 * risk_trend + 0.15 * risk_stability AS warning_score
FROM signs
