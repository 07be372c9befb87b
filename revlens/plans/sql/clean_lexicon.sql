SELECT token, CAST(weight AS INTEGER) AS weight FROM {{lexicon_clean}}
