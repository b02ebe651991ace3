WITH taken AS (SELECT DISTINCT game_id, player_id, shot_number, shot_result = 'made' AS hit FROM shot_logs),
placed AS (
  SELECT *, row_number() OVER w AS place,
         row_number() OVER (PARTITION BY game_id, player_id, hit ORDER BY shot_number) AS place_alike
  FROM taken WINDOW w AS (PARTITION BY game_id, player_id ORDER BY shot_number)),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, player_id, hit, place - place_alike ORDER BY shot_number)
            * CASE WHEN hit THEN 1 ELSE -1 END AS run
  FROM placed),
after AS (
  SELECT player_id, hit, lag(run) OVER (PARTITION BY game_id, player_id ORDER BY shot_number) AS streak FROM runs)
SELECT a.player_id, any_value(p.player_name) AS player_name, CAST(streak AS INTEGER) AS streak, count(*) AS attempts,
       count(*) FILTER (hit) AS made, count(*) FILTER (hit) / count(*) AS hit_rate
FROM after a LEFT JOIN players p ON p.player_id = a.player_id
WHERE streak IS NOT NULL GROUP BY a.player_id, streak
