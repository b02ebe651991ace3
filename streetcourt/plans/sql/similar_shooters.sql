WITH taken AS (
  SELECT DISTINCT game_id, player_id, shot_number, TRY_CAST(trim(shot_dist) AS DOUBLE) AS shot_dist,
         TRY_CAST(trim(close_def_dist) AS DOUBLE) AS close_def_dist, TRY_CAST(trim(shot_clock) AS DOUBLE) AS shot_clock
  FROM shot_logs),
kept AS (SELECT * FROM taken WHERE isfinite(shot_dist) AND isfinite(close_def_dist) AND isfinite(shot_clock)),
cuts AS (SELECT median(shot_dist) AS d, median(close_def_dist) AS c, median(shot_clock) AS k FROM kept),
kinds AS (
  SELECT player_id, (shot_dist >= d)::INT * 4 + (close_def_dist >= c)::INT * 2 + (shot_clock >= k)::INT AS kind FROM kept, cuts),
profiles AS (
  SELECT player_id, count(*) AS shots,
         [count(*) FILTER (kind = 0) / count(*), count(*) FILTER (kind = 1) / count(*), count(*) FILTER (kind = 2) / count(*),
          count(*) FILTER (kind = 3) / count(*), count(*) FILTER (kind = 4) / count(*), count(*) FILTER (kind = 5) / count(*),
          count(*) FILTER (kind = 6) / count(*), count(*) FILTER (kind = 7) / count(*)] AS profile
  FROM kinds GROUP BY player_id),
distances AS (
  SELECT a.player_id, b.player_id AS similar_player_id, b.shots, round(list_distance(a.profile, b.profile), 9) AS distance
  FROM profiles a JOIN profiles b ON a.player_id <> b.player_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY distance, shots DESC, similar_player_id) AS rank FROM distances)
SELECT r.player_id, p.player_name, CAST(rank AS INTEGER) AS rank, similar_player_id, q.player_name AS similar_player_name, distance
FROM ranked r LEFT JOIN players p ON p.player_id = r.player_id LEFT JOIN players q ON q.player_id = similar_player_id
WHERE rank <= 5
