WITH latest AS (
  SELECT DISTINCT ON (summons_number) * FROM parking_tickets ORDER BY summons_number, loaded_at DESC),
hours AS (
  SELECT *, CAST(CASE WHEN violation_time IS NULL OR length(violation_time) < 5 THEN NULL WHEN NOT regexp_matches(substr(violation_time, 1, 2), '^([0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$') THEN NULL WHEN right(violation_time, 1) IN ('A', 'a') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) END WHEN right(violation_time, 1) IN ('P', 'p') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 12 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) + 12 END END AS INTEGER) AS hour
  FROM latest WHERE regexp_matches(plate_id, '\S') AND plate_id <> 'BLANKPLATE'),
timed AS (
  SELECT plate_id, registration_state, loaded_at,
         try_strptime(issue_date || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ':' || substr(violation_time, 3, 2), '%m/%d/%Y %H:%M') AS time
  FROM hours
  WHERE hour BETWEEN 0 AND 23 AND regexp_matches(issue_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
    AND regexp_matches(substr(violation_time, 3, 2), '^[0-9]{2}$')),
marked AS (
  SELECT plate_id, registration_state, time,
         coalesce(time > lag(time) OVER vehicle + INTERVAL 7 DAYS, true) AS begins
  FROM timed WHERE time <= timezone('UTC', loaded_at)
  WINDOW vehicle AS (PARTITION BY plate_id, registration_state ORDER BY time)),
bursts AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY plate_id, registration_state ORDER BY time) AS burst FROM marked)
SELECT plate_id, registration_state, min(time) AS first_time, max(time) AS last_time, count(*) AS tickets
FROM bursts GROUP BY plate_id, registration_state, burst HAVING count(*) > 1
