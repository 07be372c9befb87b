WITH lx AS (UNPIVOT (SELECT review_id, np, fso, fals, mo, sflam, ms, mss FROM {{lexicon_ratings}})
            ON np, fso, fals, mo, sflam, ms, mss INTO NAME strategy VALUE lex),
     md AS (UNPIVOT (SELECT review_id, np, fso, fals, mo, sflam, ms, mss FROM {{model_ratings}})
            ON np, fso, fals, mo, sflam, ms, mss INTO NAME strategy VALUE model)
SELECT strategy, count(*) AS n_reviews, avg(abs(lex - model)) AS mean_abs_diff,
       CASE WHEN count(*) >= 2 AND stddev_pop(lex) > 0 AND stddev_pop(model) > 0 THEN corr(lex, model) END AS correlation
FROM lx JOIN md USING (review_id, strategy)
WHERE lex IS NOT NULL AND model IS NOT NULL
GROUP BY strategy
