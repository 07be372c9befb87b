SELECT review_id, pos, n, label,
       CAST(CASE lower(regexp_replace(label, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'))
         WHEN 'very positive' THEN 5 WHEN 'strongly positive' THEN 5
         WHEN 'positive' THEN 4 WHEN 'neutral' THEN 3 WHEN 'negative' THEN 2
         WHEN 'very negative' THEN 1 WHEN 'strongly negative' THEN 1 END AS INTEGER) AS score
FROM {{latest_labels}}
WHERE review_id IN (SELECT review_id FROM reviews)
