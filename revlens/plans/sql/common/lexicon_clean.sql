SELECT token, arg_max(weight, abs(weight) * 2 + CASE WHEN weight > 0 THEN 1 ELSE 0 END) AS weight
FROM (SELECT lower(regexp_replace(nfc_normalize(token), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS token,
             weight
      FROM lexicon WHERE weight IS NOT NULL)
WHERE token <> '' AND NOT regexp_matches(token, '[\s\p{Z}\x{85}\x{0B}]')
GROUP BY token
