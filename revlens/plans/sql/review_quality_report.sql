WITH r AS (
  SELECT *,
         CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS ty,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS ey
  FROM reviews)
SELECT 'null_asin' AS rule, count(*) FILTER (WHERE asin IS NULL) AS n_rows FROM r
UNION ALL SELECT 'bad_stars', count(*) FILTER (WHERE overall IS NULL OR overall < 1 OR overall > 5) FROM r
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE reviewText IS NULL OR NOT regexp_matches(reviewText, '[^ \t\n\r\f\x0B]')) FROM r
UNION ALL SELECT 'bad_review_time', count(*) FILTER (WHERE ty IS NULL) FROM r
UNION ALL SELECT 'missing_unix_time', count(*) FILTER (WHERE unixReviewTime IS NULL) FROM r
UNION ALL SELECT 'year_mismatch', count(*) FILTER (WHERE ty IS NOT NULL AND ey IS NOT NULL AND ty <> ey) FROM r
UNION ALL SELECT 'kept', (SELECT count(*) FROM {{cleaned}})
