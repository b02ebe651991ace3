SELECT summons_number, plate_id, registration_state, plate_type, issue_date, violation_code, vehicle_body_type, vehicle_make, issuing_agency, street_code1, street_code2, street_code3, violation_precinct, issuer_code, CAST(CASE WHEN violation_time IS NULL OR length(violation_time) < 5 THEN NULL WHEN NOT regexp_matches(substr(violation_time, 1, 2), '^([0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$') THEN NULL WHEN right(violation_time, 1) IN ('A', 'a') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) END WHEN right(violation_time, 1) IN ('P', 'p') THEN CASE WHEN TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) = 12 THEN 12 ELSE TRY_CAST(regexp_replace(substr(violation_time, 1, 2), '\s', '', 'g') AS INTEGER) + 12 END END AS INTEGER) AS violation_time, violation_county, house_number, street_name, CASE WHEN vehicle_color IS NULL OR vehicle_color = '' THEN NULL ELSE CASE upper(regexp_replace(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) WHEN 'BL' THEN 'BLUE' WHEN 'BK' THEN 'BLACK' WHEN 'WH' THEN 'WHITE' WHEN 'GY' THEN 'GRAY' WHEN 'YW' THEN 'YELLOW' WHEN 'OR' THEN 'ORANGE' WHEN 'RD' THEN 'RED' WHEN 'SIL' THEN 'SILVER' WHEN 'TN' THEN 'TAN' ELSE upper(regexp_replace(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) END END AS vehicle_color, vehicle_year, violation_description, loaded_at FROM parking_tickets WHERE summons_number IS NOT NULL AND plate_id IS NOT NULL AND registration_state IS NOT NULL AND plate_type IS NOT NULL AND issue_date IS NOT NULL AND violation_code IS NOT NULL AND vehicle_body_type IS NOT NULL AND vehicle_make IS NOT NULL AND issuing_agency IS NOT NULL AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL AND violation_precinct IS NOT NULL AND issuer_code IS NOT NULL AND violation_time IS NOT NULL AND violation_county IS NOT NULL AND house_number IS NOT NULL AND street_name IS NOT NULL AND vehicle_color IS NOT NULL AND vehicle_year IS NOT NULL AND violation_description IS NOT NULL AND loaded_at IS NOT NULL
