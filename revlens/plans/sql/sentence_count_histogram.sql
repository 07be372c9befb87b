SELECT n, count(*) AS n_reviews FROM (SELECT DISTINCT review_id, n FROM {{sentences}}) GROUP BY n
