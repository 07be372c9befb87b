WITH kv AS (
  SELECT s, unnest(json_keys(s)) AS field FROM {{parsed_lines}} WHERE is_object
), typed AS (
  SELECT field, json_type(s, '$."' || field || '"') AS t,
         json_extract(s, '$."' || field || '"') AS val
  FROM kv
)
SELECT field,
       field IN ('asin', 'helpful', 'overall', 'reviewText', 'reviewTime', 'reviewerID', 'reviewerName', 'summary',
                 'unixReviewTime') AS known,
       count(*) AS n_present,
       count(*) FILTER (WHERE t = 'NULL') AS n_null,
       CASE WHEN field IN ('asin', 'helpful', 'overall', 'reviewText', 'reviewTime', 'reviewerID', 'reviewerName',
                           'summary', 'unixReviewTime') THEN
         count(*) FILTER (WHERE t <> 'NULL' AND NOT (
           CASE WHEN field IN ('asin', 'reviewText', 'reviewTime', 'reviewerID', 'reviewerName', 'summary') THEN t = 'VARCHAR'
                WHEN field = 'overall' THEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                WHEN field = 'unixReviewTime' THEN t IN ('BIGINT', 'UBIGINT')
                ELSE t = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(val, '$[*]'),
                                                         lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true)
           END))
       END AS n_wrong_type
FROM typed GROUP BY field
