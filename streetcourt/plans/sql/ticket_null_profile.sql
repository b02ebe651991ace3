SELECT 'summons_number' AS column_name, count(*) FILTER (WHERE summons_number IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM parking_tickets
UNION ALL
SELECT 'plate_id' AS column_name, count(*) FILTER (WHERE plate_id IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(plate_id, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'registration_state' AS column_name, count(*) FILTER (WHERE registration_state IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(registration_state, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'plate_type' AS column_name, count(*) FILTER (WHERE plate_type IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(plate_type, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'issue_date' AS column_name, count(*) FILTER (WHERE issue_date IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(issue_date, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'violation_code' AS column_name, count(*) FILTER (WHERE violation_code IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(violation_code, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'vehicle_body_type' AS column_name, count(*) FILTER (WHERE vehicle_body_type IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(vehicle_body_type, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'vehicle_make' AS column_name, count(*) FILTER (WHERE vehicle_make IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(vehicle_make, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'issuing_agency' AS column_name, count(*) FILTER (WHERE issuing_agency IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(issuing_agency, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'street_code1' AS column_name, count(*) FILTER (WHERE street_code1 IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(street_code1, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'street_code2' AS column_name, count(*) FILTER (WHERE street_code2 IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(street_code2, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'street_code3' AS column_name, count(*) FILTER (WHERE street_code3 IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(street_code3, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'violation_precinct' AS column_name, count(*) FILTER (WHERE violation_precinct IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(violation_precinct, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'issuer_code' AS column_name, count(*) FILTER (WHERE issuer_code IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(issuer_code, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'violation_time' AS column_name, count(*) FILTER (WHERE violation_time IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(violation_time, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'violation_county' AS column_name, count(*) FILTER (WHERE violation_county IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(violation_county, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'house_number' AS column_name, count(*) FILTER (WHERE house_number IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(house_number, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'street_name' AS column_name, count(*) FILTER (WHERE street_name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(street_name, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'vehicle_color' AS column_name, count(*) FILTER (WHERE vehicle_color IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'vehicle_year' AS column_name, count(*) FILTER (WHERE vehicle_year IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(vehicle_year, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'violation_description' AS column_name, count(*) FILTER (WHERE violation_description IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(violation_description, '^[\pZ\t\n\x0B\f\r\x{85}]*$')) AS blanks FROM parking_tickets
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM parking_tickets
