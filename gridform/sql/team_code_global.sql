SELECT team_name, CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS constructor_id
FROM (SELECT DISTINCT team_name FROM race_results)
