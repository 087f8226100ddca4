WITH -- @entries
-- @split
SELECT event_id, driver_number, row_idx FROM split
