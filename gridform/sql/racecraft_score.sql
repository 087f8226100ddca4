WITH -- @entries
SELECT event_id, driver_number, grid_position - finish_position AS racecraft_score FROM entries
