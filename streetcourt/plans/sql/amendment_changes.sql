WITH versions AS (SELECT DISTINCT * FROM parking_tickets),
compared AS (
  SELECT lag(loaded_at) OVER w IS NOT NULL AS amends,
         vehicle_color IS DISTINCT FROM lag(vehicle_color) OVER w AS color_changed,
         violation_code IS DISTINCT FROM lag(violation_code) OVER w AS code_changed,
         others IS DISTINCT FROM lag(others) OVER w AS other_changed
  FROM (SELECT summons_number, loaded_at, vehicle_color, violation_code,
               to_json(struct_pack(plate_id, registration_state, plate_type, issue_date, vehicle_body_type, vehicle_make,
                 issuing_agency, street_code1, street_code2, street_code3, violation_precinct, issuer_code, violation_time,
                 violation_county, house_number, street_name, vehicle_year, violation_description)) AS others
        FROM versions)
  WINDOW w AS (PARTITION BY summons_number ORDER BY loaded_at))
SELECT 'vehicle_color' AS field, count(*) FILTER (amends AND color_changed) AS amendments FROM compared
UNION ALL SELECT 'violation_code', count(*) FILTER (amends AND code_changed) FROM compared
UNION ALL SELECT 'other', count(*) FILTER (amends AND other_changed) FROM compared
