WITH -- @entries
-- @features
SELECT event_id, driver_number, team_avg_lap FROM features
