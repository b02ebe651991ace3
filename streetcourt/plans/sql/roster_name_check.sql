WITH named AS (
  SELECT 'shooter' AS role, player_id, CASE WHEN player_name = '' THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(player_name, '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS name FROM shot_logs
  UNION ALL
  SELECT 'defender' AS role, closest_defender_player_id AS player_id, CASE WHEN closest_defender IS NULL THEN NULL WHEN len(string_split(closest_defender, ', ')) = 2 THEN array_to_string(list_transform(regexp_extract_all((string_split(closest_defender, ', '))[2], '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all((string_split(closest_defender, ', '))[1], '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') ELSE array_to_string(list_transform(regexp_extract_all(closest_defender, '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS name
  FROM shot_logs WHERE closest_defender_player_id IS NOT NULL)
SELECT n.role, n.player_id, any_value(p.player_name) AS roster_name, count(*) AS rows, count(DISTINCT n.name) AS names,
       count(*) FILTER (WHERE n.name IS NULL OR p.player_name IS NULL OR n.name <> p.player_name) AS mismatched
FROM named n LEFT JOIN players p ON n.player_id = p.player_id
GROUP BY n.role, n.player_id
