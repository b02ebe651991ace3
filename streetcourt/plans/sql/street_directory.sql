WITH counted AS (
  SELECT street_code1 AS street_code, upper(regexp_replace(street_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) AS street_name, count(*) AS named
  FROM parking_tickets
  WHERE regexp_replace(street_code1, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND street_code1 <> '0'
    AND regexp_replace(street_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> ''
  GROUP BY ALL)
SELECT street_code, street_name, named, sum(named) OVER (PARTITION BY street_code)::BIGINT AS tickets
FROM counted
QUALIFY row_number() OVER (PARTITION BY street_code ORDER BY named DESC, street_name) = 1
