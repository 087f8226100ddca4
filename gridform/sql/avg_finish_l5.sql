WITH -- @entries
-- @features
SELECT event_id, driver_number, avg_finish_l5 FROM features
