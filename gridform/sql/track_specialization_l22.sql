WITH -- @entries
-- @features
SELECT event_id, driver_number, track_specialization_l22 FROM features
