WITH RECURSIVE posted AS (
  SELECT DISTINCT reviewerID, trim(reviewText, ' ' || chr(9) || chr(10) || chr(13)) AS text FROM {{cleaned}}
  WHERE length(trim(reviewText, ' ' || chr(9) || chr(10) || chr(13))) >= 100),
links AS (SELECT DISTINCT a.reviewerID AS a, b.reviewerID AS b FROM posted a JOIN posted b ON a.text = b.text AND a.reviewerID <> b.reviewerID),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
rings AS (SELECT a AS reviewerID, min(b) AS ring_id FROM reached GROUP BY a)
SELECT reviewerID, ring_id, count(*) OVER (PARTITION BY ring_id) AS n_reviewers FROM rings
