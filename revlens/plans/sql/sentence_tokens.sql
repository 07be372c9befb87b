SELECT review_id, pos, tpos, token FROM {{tokens}}
