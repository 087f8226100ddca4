SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_id, abbreviation AS driver,
       team_name AS constructor, team_id AS constructor_id, CAST(position AS INTEGER) AS finish_position, status
FROM race_results
