WITH reviews AS (SELECT * FROM main.reviews
                 UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no), -row_number() OVER () AS review_id FROM {{landed}})
SELECT strategy, CAST(sum(n) AS BIGINT) AS n_rated, count(*) FILTER (WHERE n > 0) AS n_products,
       sqrt(avg(sq_error) FILTER (WHERE n > 0)) AS rmse, avg(abs_error) FILTER (WHERE n > 0) AS mae
FROM {{product_errors_by_strategy}} GROUP BY strategy
