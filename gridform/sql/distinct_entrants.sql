WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT event_id, driver_id, grid_position, qualifying_time, race_id, circuit_name FROM entrants
