SELECT s.review_id, s.pos, s.n, s.asin, s.overall, s.reviewerID, s.reviewTime,
       CAST(greatest(1, least(5, 3 + coalesce(sum(l.weight), 0))) AS INTEGER) AS score
FROM {{sentences}} s
LEFT JOIN {{tokens}} t ON t.review_id = s.review_id AND t.pos = s.pos
LEFT JOIN {{lexicon_clean}} l ON l.token = t.token
GROUP BY s.review_id, s.pos, s.n, s.asin, s.overall, s.reviewerID, s.reviewTime
