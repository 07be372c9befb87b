SELECT CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS n_reviews
FROM reviews GROUP BY 1
