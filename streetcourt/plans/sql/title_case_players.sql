SELECT player_name, CASE WHEN player_name = '' THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(player_name, '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS name FROM (SELECT DISTINCT player_name FROM shot_logs WHERE player_name IS NOT NULL)
