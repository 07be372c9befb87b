SELECT year, make_date(year, 1, 1) AS period_start, count(*) AS n_reviews
FROM (SELECT CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year
      FROM reviews)
WHERE year IS NOT NULL GROUP BY year ORDER BY year
