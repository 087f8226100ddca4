WITH -- @entries
-- @features
SELECT event_id, driver_number, team_avg_pace_delta_l22 FROM features
