WITH -- @entries
-- @features
SELECT event_id, driver_number, overall_reliability_rate_l22 FROM features
