WITH -- @entries
SELECT r.event_id, r.driver_number, r.finish_position, l.fastest_lap_ms, l.pit_stop_duration
FROM res r LEFT JOIN laps l USING (event_id, driver_number)
