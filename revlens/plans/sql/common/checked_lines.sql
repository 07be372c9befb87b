SELECT *,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN t_asin IS DISTINCT FROM 'VARCHAR' OR json_extract_string(s, '$.asin') = '' THEN 'missing_asin'
            WHEN t_overall NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_overall IS NULL
                 OR NOT (CAST(json_extract(s, '$.overall') AS DOUBLE) BETWEEN 1 AND 5) THEN 'bad_stars'
            WHEN t_text IS DISTINCT FROM 'VARCHAR'
                 OR NOT regexp_matches(json_extract_string(s, '$.reviewText'), '[^ \t\n\r\f\x0B]') THEN 'blank_text'
       END AS reason
FROM {{parsed_lines}}
