-- The statistics of every column of `numbers`.
SELECT column_name, count(number) AS value_count, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers)
UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
