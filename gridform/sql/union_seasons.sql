SELECT c.season, c.round_no, r.event_id, r.driver_number, r.abbreviation, r.team_name, r.team_id, r.position, r.status
FROM race_results r JOIN race_calendar c USING (event_id)
WHERE NOT c.is_testing
