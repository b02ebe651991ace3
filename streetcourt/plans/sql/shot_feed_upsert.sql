SELECT game_id, count(DISTINCT (player_id, shot_number)) AS shots, count(*) AS received
FROM shot_logs GROUP BY game_id
