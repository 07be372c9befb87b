SELECT review_id, pos, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS tpos, unnest(t) AS token
FROM (SELECT review_id, pos,
             regexp_extract_all(lower(nfc_normalize(sentence)), '[\p{L}\p{N}]+(?:''\p{L}+)?') AS t
      FROM {{sentences}})
