SELECT CAST(summons_number AS VARCHAR) AS summons_number, plate_id, registration_state, plate_type, issue_date, violation_code, vehicle_body_type, vehicle_make, issuing_agency, street_code1, street_code2, street_code3, violation_precinct, issuer_code, violation_time, violation_county, house_number, street_name, vehicle_color, vehicle_year, violation_description FROM parking_tickets
