SELECT asin, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year,
       count(*) AS n_reviews
FROM reviews GROUP BY 1, 2
