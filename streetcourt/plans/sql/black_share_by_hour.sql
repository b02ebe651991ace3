WITH t AS (SELECT CAST(CASE WHEN violation_time IS NULL OR length(violation_time) < 5 THEN NULL WHEN NOT regexp_matches(substr(violation_time, 1, 2), '^([0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$') THEN NULL WHEN right(violation_time, 1) IN ('A', 'a') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) END WHEN right(violation_time, 1) IN ('P', 'p') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 12 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) + 12 END END AS INTEGER) AS hour, CASE WHEN vehicle_color IS NULL OR vehicle_color = '' THEN NULL ELSE CASE upper(regexp_replace(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) WHEN 'BL' THEN 'BLUE' WHEN 'BK' THEN 'BLACK' WHEN 'WH' THEN 'WHITE' WHEN 'GY' THEN 'GRAY' WHEN 'YW' THEN 'YELLOW' WHEN 'OR' THEN 'ORANGE' WHEN 'RD' THEN 'RED' WHEN 'SIL' THEN 'SILVER' WHEN 'TN' THEN 'TAN' ELSE upper(regexp_replace(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) END END AS color FROM parking_tickets)
SELECT hour, count(*) AS total, count(*) FILTER (WHERE color = 'BLACK') AS black,
       CAST(count(*) FILTER (WHERE color = 'BLACK') AS DOUBLE) / count(*) AS share
FROM t WHERE hour IS NOT NULL GROUP BY hour
