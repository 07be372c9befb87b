SELECT strategy, asin, n, abs(stars - rating) AS abs_error, (stars - rating) * (stars - rating) AS sq_error
FROM (SELECT strategy, asin, count(rating) AS n, ROUND2_MEAN(overall) AS stars, ROUND2_MEAN(rating) AS rating
      FROM (SELECT asin, overall, unnest(['np', 'fso', 'fals', 'mo', 'sflam', 'ms', 'mss']) AS strategy,
                   unnest([np, fso, fals, mo, sflam, ms, mss]) AS rating FROM {{lexicon_ratings}})
      GROUP BY strategy, asin)
