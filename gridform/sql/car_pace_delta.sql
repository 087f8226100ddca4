WITH -- @entries
-- @features
SELECT event_id, driver_number, car_pace_delta FROM features
