WITH latest AS (
  SELECT summons_number, count(DISTINCT loaded_at) AS versions,
         arg_max(struct_pack(loaded_at := loaded_at, vehicle_color := vehicle_color, violation_code := violation_code), loaded_at) AS row
  FROM parking_tickets GROUP BY summons_number)
SELECT summons_number, row.loaded_at AS loaded_at, versions, row.vehicle_color AS vehicle_color, row.violation_code AS violation_code
FROM latest
