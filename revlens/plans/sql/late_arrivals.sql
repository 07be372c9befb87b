WITH landed AS (
  SELECT file_name, line_no, arrived_at, json_extract_string(s, '$.asin') AS asin,
         CASE WHEN json_type(s, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(s, '$.unixReviewTime') AS BIGINT) END AS u
  FROM {{checked_lines}} WHERE reason IS NULL)
SELECT file_name, line_no, asin, DATE '1970-01-01' + CAST(floor(u / 86400) AS INTEGER) AS review_date, arrived_at,
       CAST(floor((epoch(arrived_at) - u) / 86400) AS BIGINT) AS days_late
FROM landed WHERE u IS NOT NULL AND floor((epoch(arrived_at) - u) / 86400) > 30
