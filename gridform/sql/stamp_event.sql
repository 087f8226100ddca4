SELECT r.event_id, r.driver_number, c.season, c.round_no, c.event_name AS circuit_name,
       CAST(c.season AS VARCHAR) || '_' || CAST(c.round_no AS VARCHAR) AS race_id
FROM (SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number FROM race_results) r
JOIN race_calendar c USING (event_id)
