SELECT closest_defender, CASE WHEN closest_defender IS NULL THEN NULL WHEN len(string_split(closest_defender, ', ')) = 2 THEN array_to_string(list_transform(regexp_extract_all((string_split(closest_defender, ', '))[2], '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all((string_split(closest_defender, ', '))[1], '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') ELSE array_to_string(list_transform(regexp_extract_all(closest_defender, '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS name FROM (SELECT DISTINCT closest_defender FROM shot_logs WHERE closest_defender IS NOT NULL)
