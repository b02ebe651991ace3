WITH months AS (SELECT DISTINCT date_trunc('month', timezone('UTC', loaded_at)) AS month FROM parking_tickets)
SELECT DISTINCT ON (summons_number, month) summons_number, CAST(month AS DATE) AS month, loaded_at, vehicle_color, violation_code
FROM parking_tickets JOIN months ON timezone('UTC', loaded_at) < month + INTERVAL 1 MONTH
ORDER BY summons_number, month, loaded_at DESC
