WITH -- @entries
SELECT event_id, driver_number, season, finish_position, grid_position, qualifying_ms, fastest_lap_ms FROM entries
