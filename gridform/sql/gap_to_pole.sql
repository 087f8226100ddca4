WITH -- @entries
-- @features
SELECT event_id, driver_number, qualifying_gap_to_pole FROM features
