WITH -- @entries
-- @features
SELECT event_id, driver_number, recent_car_pace_delta_l5 FROM features
