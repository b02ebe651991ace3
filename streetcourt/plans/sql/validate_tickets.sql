WITH r AS (
  SELECT summons_number, loaded_at,
    CASE WHEN (CAST(CASE WHEN (CASE WHEN violation_time IS NULL OR length(violation_time) < 5 THEN NULL WHEN NOT regexp_matches(substr(violation_time, 1, 2), '^([0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$') THEN NULL WHEN right(violation_time, 1) IN ('A', 'a') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) END WHEN right(violation_time, 1) IN ('P', 'p') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 12 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) + 12 END END) BETWEEN 0 AND 23 THEN (CASE WHEN violation_time IS NULL OR length(violation_time) < 5 THEN NULL WHEN NOT regexp_matches(substr(violation_time, 1, 2), '^([0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$') THEN NULL WHEN right(violation_time, 1) IN ('A', 'a') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) END WHEN right(violation_time, 1) IN ('P', 'p') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 12 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) + 12 END END) END AS INTEGER)) IS NULL THEN 'bad_time'
         WHEN (street_code1 IS NOT NULL AND NOT regexp_matches(street_code1, '^[0-9]+$'))
           OR (street_code2 IS NOT NULL AND NOT regexp_matches(street_code2, '^[0-9]+$'))
           OR (street_code3 IS NOT NULL AND NOT regexp_matches(street_code3, '^[0-9]+$')) THEN 'bad_street_code'
         WHEN NOT coalesce(regexp_matches(issue_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                  AND year(try_strptime(issue_date, '%m/%d/%Y')) BETWEEN 2000 AND 2029, FALSE) THEN 'bad_date'
    END AS reason
  FROM parking_tickets)
SELECT summons_number, loaded_at, reason IS NULL AS valid, reason FROM r
