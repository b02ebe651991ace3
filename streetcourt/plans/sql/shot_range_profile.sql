SELECT 'close_def_dist' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CASE WHEN regexp_matches(trim(close_def_dist), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(close_def_dist) AS DOUBLE) END AS x FROM shot_logs))
UNION ALL
SELECT 'shot_clock' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CASE WHEN regexp_matches(trim(shot_clock), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(shot_clock) AS DOUBLE) END AS x FROM shot_logs))
UNION ALL
SELECT 'shot_dist' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CASE WHEN regexp_matches(trim(shot_dist), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(shot_dist) AS DOUBLE) END AS x FROM shot_logs))
UNION ALL
SELECT 'touch_time' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CASE WHEN regexp_matches(trim(touch_time), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(touch_time) AS DOUBLE) END AS x FROM shot_logs))
UNION ALL
SELECT 'dribbles' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CAST(dribbles AS DOUBLE) AS x FROM shot_logs))
UNION ALL
SELECT 'final_margin' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CAST(final_margin AS DOUBLE) AS x FROM shot_logs))
UNION ALL
SELECT 'pts' AS column_name, min(v) AS min_value, max(v) AS max_value FROM (SELECT CASE WHEN isnan(x) THEN NULL ELSE x END AS v FROM (SELECT CAST(pts AS DOUBLE) AS x FROM shot_logs))
