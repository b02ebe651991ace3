SELECT 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'matchup' AS column_name, count(*) FILTER (WHERE matchup IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'w' AS column_name, count(*) FILTER (WHERE w IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'final_margin' AS column_name, count(*) FILTER (WHERE final_margin IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'shot_number' AS column_name, count(*) FILTER (WHERE shot_number IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'period' AS column_name, count(*) FILTER (WHERE period IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'game_clock' AS column_name, count(*) FILTER (WHERE game_clock IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'shot_clock' AS column_name, count(*) FILTER (WHERE shot_clock IS NULL OR shot_clock IN ('', 'NaN')) AS missing FROM shot_logs
UNION ALL
SELECT 'dribbles' AS column_name, count(*) FILTER (WHERE dribbles IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'touch_time' AS column_name, count(*) FILTER (WHERE touch_time IS NULL OR touch_time IN ('', 'NaN')) AS missing FROM shot_logs
UNION ALL
SELECT 'shot_dist' AS column_name, count(*) FILTER (WHERE shot_dist IS NULL OR shot_dist IN ('', 'NaN')) AS missing FROM shot_logs
UNION ALL
SELECT 'pts_type' AS column_name, count(*) FILTER (WHERE pts_type IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'shot_result' AS column_name, count(*) FILTER (WHERE shot_result IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'closest_defender' AS column_name, count(*) FILTER (WHERE closest_defender IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'closest_defender_player_id' AS column_name, count(*) FILTER (WHERE closest_defender_player_id IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'close_def_dist' AS column_name, count(*) FILTER (WHERE close_def_dist IS NULL OR close_def_dist IN ('', 'NaN')) AS missing FROM shot_logs
UNION ALL
SELECT 'fgm' AS column_name, count(*) FILTER (WHERE fgm IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'pts' AS column_name, count(*) FILTER (WHERE pts IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'player_name' AS column_name, count(*) FILTER (WHERE player_name IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'player_id' AS column_name, count(*) FILTER (WHERE player_id IS NULL) AS missing FROM shot_logs
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS missing FROM shot_logs
