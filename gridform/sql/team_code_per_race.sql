SELECT event_id, team_name,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY best NULLS LAST, team_name) AS INTEGER) AS constructor_id
FROM (SELECT event_id, team_name, min(position) AS best FROM race_results GROUP BY 1, 2)
