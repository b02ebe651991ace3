SELECT summons_number, loaded_at, violation_time, vehicle_color, street_code1, street_code2, street_code3 FROM parking_tickets ORDER BY summons_number, loaded_at LIMIT 20
