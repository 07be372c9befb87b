SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank, token, n_occurrences, n_reviews
FROM (SELECT token, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews
      FROM {{tokens}} WHERE token NOT IN (SELECT token FROM {{lexicon_clean}})
      GROUP BY token)
ORDER BY n_occurrences DESC, token LIMIT 1000
