WITH errors AS (SELECT *, list_position(['np', 'fso', 'fals', 'mo', 'sflam', 'ms', 'mss'], strategy) AS place
                FROM {{product_errors_by_strategy}} WHERE n > 0)
SELECT a.strategy AS strategy_a, b.strategy AS strategy_b, count(*) AS n_products, avg(a.abs_error - b.abs_error) AS mean_diff,
       stddev_samp(a.abs_error - b.abs_error) / sqrt(count(*)) AS std_error
FROM errors a JOIN errors b ON a.asin = b.asin AND a.place < b.place GROUP BY a.strategy, b.strategy
