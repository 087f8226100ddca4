WITH -- @entries
-- @features
SELECT event_id, driver_number, avg_racecraft_l22 FROM features
