WITH rated AS (
  SELECT r.asin, r.overall, r.np, CAST(floor(v.unixReviewTime / 86400) AS BIGINT) AS day
  FROM {{lexicon_ratings}} r JOIN reviews v USING (review_id)
  WHERE floor(v.unixReviewTime / 86400) BETWEEN -719162 AND 2932896),
splits AS (
  SELECT d.asin, d.day, count(*) FILTER (WHERE r.day < d.day) AS n_before, count(*) FILTER (WHERE r.day >= d.day) AS n_after,
         avg(r.overall) FILTER (WHERE r.day < d.day) AS stars_before, avg(r.overall) FILTER (WHERE r.day >= d.day) AS stars_after,
         avg(r.np) FILTER (WHERE r.day < d.day) AS text_before, avg(r.np) FILTER (WHERE r.day >= d.day) AS text_after
  FROM (SELECT DISTINCT asin, day FROM rated) d JOIN rated r USING (asin)
  GROUP BY d.asin, d.day),
scored AS (
  SELECT *, n_before * n_after * (stars_after - stars_before) ** 2 AS score FROM splits WHERE n_before >= 10 AND n_after >= 10),
best AS (SELECT *, max(score) OVER (PARTITION BY asin) AS top FROM scored)
SELECT asin, DATE '1970-01-01' + CAST(day AS INTEGER) AS shift_day, n_before, n_after, stars_before, stars_after, text_before, text_after
FROM best WHERE top > 1e-6 AND score >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY day) = 1
