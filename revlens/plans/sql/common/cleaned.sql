SELECT * FROM reviews
WHERE asin IS NOT NULL AND overall BETWEEN 1.0 AND 5.0
  AND regexp_matches(reviewText, '[^ \t\n\r\f\x0B]')
