SELECT event_id, driver_id, grid_position, qualifying_time, race_id, circuit_name FROM upcoming_grid
