WITH clean_raw AS (
  SELECT game_id,
         CASE WHEN player_name = '' THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(player_name, '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS player_name,
         CASE WHEN closest_defender IS NULL THEN NULL WHEN len(string_split(closest_defender, ', ')) = 2 THEN array_to_string(list_transform(regexp_extract_all((string_split(closest_defender, ', '))[2], '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all((string_split(closest_defender, ', '))[1], '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') ELSE array_to_string(list_transform(regexp_extract_all(closest_defender, '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END AS closest_defender,
         CASE WHEN regexp_matches(trim(close_def_dist), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(close_def_dist) AS DOUBLE) END AS close_def_dist,
         CASE WHEN regexp_matches(trim(shot_clock), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(shot_clock) AS DOUBLE) END AS shot_clock,
         CASE WHEN regexp_matches(trim(shot_dist), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(shot_dist) AS DOUBLE) END AS shot_dist,
         CASE WHEN regexp_matches(trim(fgm), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fgm) AS INTEGER) END AS fgm
  FROM shot_logs
  WHERE TRUE
),
clean AS (
  SELECT * FROM clean_raw
  WHERE player_name IS NOT NULL AND closest_defender IS NOT NULL AND fgm IS NOT NULL
    AND isfinite(close_def_dist) AND isfinite(shot_clock) AND isfinite(shot_dist)
)
SELECT game_id, player_name, closest_defender, fgm, [close_def_dist, shot_clock, shot_dist] AS features FROM clean
