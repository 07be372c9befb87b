SELECT review_id, pos, CAST(count(*) OVER (PARTITION BY review_id) AS INTEGER) AS n, label, scored_at
FROM (SELECT DISTINCT l.review_id, l.pos, l.label, l.scored_at
      FROM sentence_labels l
      WHERE l.scored_at = (SELECT max(m.scored_at) FROM sentence_labels m WHERE m.review_id = l.review_id))
