WITH t AS (SELECT CAST(CASE WHEN violation_time IS NULL OR length(violation_time) < 5 THEN NULL WHEN NOT regexp_matches(substr(violation_time, 1, 2), '^([0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$') THEN NULL WHEN right(violation_time, 1) IN ('A', 'a') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) END WHEN right(violation_time, 1) IN ('P', 'p') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 12 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) + 12 END END AS INTEGER) AS hour FROM parking_tickets WHERE (street_code1 IN ('34510', '10030', '34050') OR street_code2 IN ('34510', '10030', '34050') OR street_code3 IN ('34510', '10030', '34050')))
SELECT hour, count(*) AS tickets FROM t WHERE hour IS NOT NULL GROUP BY hour ORDER BY tickets DESC, hour LIMIT 1
