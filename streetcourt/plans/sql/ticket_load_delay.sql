SELECT CASE WHEN regexp_matches(issue_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                 AND year(try_strptime(issue_date, '%m/%d/%Y')) BETWEEN 2000 AND 2029
            THEN CAST(date_diff('day', CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) END AS delay_days,
       count(*) AS tickets
FROM parking_tickets GROUP BY ALL
