SELECT review_id, asin, overall, CAST(n AS INTEGER) AS n, np, fso, fals, mo, sflam, ms, mss FROM {{lexicon_ratings}}
