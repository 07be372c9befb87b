SELECT * FROM (
  SELECT review_id, asin,
         CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS text_year,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS epoch_year
  FROM reviews)
WHERE text_year IS NOT NULL AND epoch_year IS NOT NULL AND text_year <> epoch_year
