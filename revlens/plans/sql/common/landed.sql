SELECT file_name, line_no,
       json_extract_string(s, '$.asin') AS asin,
       CASE WHEN json_type(s, '$.helpful') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(s, '$.helpful[*]'),
                                                           lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true)
            THEN CAST(json_extract(s, '$.helpful') AS BIGINT[]) END AS helpful,
       CAST(json_extract(s, '$.overall') AS DOUBLE) AS overall,
       json_extract_string(s, '$.reviewText') AS reviewText,
       CASE WHEN json_type(s, '$.reviewTime') = 'VARCHAR' THEN json_extract_string(s, '$.reviewTime') END AS reviewTime,
       CASE WHEN json_type(s, '$.reviewerID') = 'VARCHAR' THEN json_extract_string(s, '$.reviewerID') END AS reviewerID,
       CASE WHEN json_type(s, '$.reviewerName') = 'VARCHAR' THEN json_extract_string(s, '$.reviewerName') END AS reviewerName,
       CASE WHEN json_type(s, '$.summary') = 'VARCHAR' THEN json_extract_string(s, '$.summary') END AS summary,
       CASE WHEN json_type(s, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(s, '$.unixReviewTime') AS BIGINT) END AS unixReviewTime
FROM {{checked_lines}} WHERE reason IS NULL
