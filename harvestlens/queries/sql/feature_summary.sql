SELECT feature, round_even(avg(number), 2) AS mean_value, round_even(stddev_samp(number), 2) AS std_value,
       round_even(min(number), 2) AS min_value, round_even(max(number), 2) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (record_id, region_name, crop_type, risk_label))::DOUBLE FROM ({extended_features}))
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(*)))
GROUP BY feature
