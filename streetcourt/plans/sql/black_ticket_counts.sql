SELECT count(*) FILTER (WHERE (CASE WHEN vehicle_color IS NULL OR vehicle_color = '' THEN NULL ELSE CASE upper(regexp_replace(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) WHEN 'BL' THEN 'BLUE' WHEN 'BK' THEN 'BLACK' WHEN 'WH' THEN 'WHITE' WHEN 'GY' THEN 'GRAY' WHEN 'YW' THEN 'YELLOW' WHEN 'OR' THEN 'ORANGE' WHEN 'RD' THEN 'RED' WHEN 'SIL' THEN 'SILVER' WHEN 'TN' THEN 'TAN' ELSE upper(regexp_replace(vehicle_color, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) END END) = 'BLACK') AS matching, count(*) AS total FROM parking_tickets
