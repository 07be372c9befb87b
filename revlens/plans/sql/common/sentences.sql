SELECT review_id, asin, overall, reviewerID, reviewTime, len(sarr) AS n,
       CAST(generate_subscripts(sarr, 1) - 1 AS INTEGER) AS pos, unnest(sarr) AS sentence
FROM (SELECT *,
             list_filter(
               list_transform(
                 string_split(regexp_replace(reviewText, '([.!?]+["'')\]]*)[ \t\r\n]+', '\1' || chr(10), 'g'), chr(10)),
                 lambda s: regexp_replace(s, '^[ \t\r]+|[ \t\r]+$', '', 'g')),
               lambda s: s <> '') AS sarr
      FROM {{cleaned}})
