WITH l AS (
  SELECT json_extract_string(s, '$.asin') AS asin, CAST(json_extract(s, '$.overall') AS DOUBLE) AS overall
  FROM {{checked_lines}} WHERE reason IS NULL),
u AS (SELECT asin, overall FROM {{cleaned}} UNION ALL SELECT asin, overall FROM l)
SELECT asin, count(*) AS n_reviews, sum(overall) AS sum_overall,
       floor(sum(overall) / count(*) * 100.0 + 0.5) / 100.0 AS avg_overall
FROM u GROUP BY asin
