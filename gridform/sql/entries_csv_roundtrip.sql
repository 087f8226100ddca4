WITH -- @entries
SELECT event_id, driver_number, race_id, circuit_name, status, finish_position, grid_position,
       qualifying_ms, fastest_lap_ms, pit_stop_duration FROM entries
